SELECT c.sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, c.commit.committer.date AS committed_at, g.created_at, g.continent
FROM repo_commits c JOIN commit_geo g ON c.sha = g.sha
 AND g.created_at >= c.commit.committer.date - INTERVAL 60 MINUTES
 AND g.created_at <= c.commit.committer.date + INTERVAL 30 MINUTES
