WITH l AS (SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, max(commit.committer.date) AS last_commit FROM repo_commits
           WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL GROUP BY 1)
SELECT repo, last_commit, CAST(DATE '2020-04-01' - CAST(timezone('UTC', last_commit) AS DATE) AS BIGINT) AS days_idle
FROM l WHERE DATE '2020-04-01' - CAST(timezone('UTC', last_commit) AS DATE) > 90
