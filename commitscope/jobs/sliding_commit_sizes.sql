WITH r AS (SELECT CAST(floor(epoch(commit.committer.date) / 43200) AS BIGINT) AS s,
                  CASE WHEN stats.total > 20 THEN 'large' ELSE 'small' END AS type FROM repo_commits)
SELECT to_timestamp((s - k) * 43200) AS window_start, type, count(*) AS count
FROM r, range(0, 4) t(k) GROUP BY 1, 2
