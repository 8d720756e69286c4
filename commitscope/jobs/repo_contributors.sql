SELECT repo, count(*) AS commits, list_sort(list_distinct(list(committer))) AS committers
FROM (SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, commit.committer.name AS committer FROM repo_commits)
WHERE repo IS NOT NULL GROUP BY repo
