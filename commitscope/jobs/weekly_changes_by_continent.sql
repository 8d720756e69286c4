WITH c AS (SELECT sha, commit.committer.date AS ts,
                  coalesce(list_sum(list_transform(list_filter(files, lambda f: ends_with(f.filename, '.java')),
                                                   lambda f: coalesce(f.changes, 0))), 0) AS ch
           FROM repo_commits),
p AS (SELECT c.ts, c.ch, g.continent FROM c JOIN commit_geo g ON c.sha = g.sha
       AND g.created_at >= c.ts - INTERVAL 60 MINUTES AND g.created_at <= c.ts + INTERVAL 30 MINUTES
      WHERE g.continent IS NOT NULL)
SELECT to_timestamp(CAST(floor(epoch(ts) / 604800) AS BIGINT) * 604800) AS window_start, continent,
       CAST(sum(ch) AS BIGINT) AS amount
FROM p GROUP BY 1, 2 HAVING sum(ch) > 0
