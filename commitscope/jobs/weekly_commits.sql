SELECT repository, week, year, count(*) AS count FROM (
  SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repository,
         CAST(weekofyear(CAST(timezone('UTC', commit.committer.date) AS DATE)) AS INTEGER) AS week,
         CAST(year(CAST(timezone('UTC', commit.committer.date) AS DATE)) AS INTEGER) AS year
  FROM repo_commits)
WHERE repository IS NOT NULL GROUP BY 1, 2, 3 ORDER BY year, week, repository
