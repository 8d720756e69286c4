WITH r AS (SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, CAST(floor(epoch(commit.committer.date) / 86400) AS BIGINT) AS d,
                  commit.committer.name AS committer, coalesce(stats.total, 0) AS total FROM repo_commits),
p AS (SELECT repo, d, committer, count(*) AS n, sum(total) AS changes FROM r WHERE repo IS NOT NULL GROUP BY ALL),
g AS (SELECT repo, d, sum(n) AS c, count(committer) AS m, sum(changes) AS ch, max(n) AS top FROM p GROUP BY ALL)
SELECT g.repo, strftime(to_timestamp(g.d * 86400), '%d-%m-%Y') AS date, CAST(g.c AS BIGINT) AS amountOfCommits,
       CAST(g.m AS BIGINT) AS amountOfCommitters, CAST(g.ch AS BIGINT) AS totalChanges,
       (SELECT string_agg(committer, ',' ORDER BY committer) FROM p
        WHERE p.repo = g.repo AND p.d = g.d AND p.n = g.top) AS mostPopularCommitter
FROM g WHERE g.c > 20 AND g.m <= 2
