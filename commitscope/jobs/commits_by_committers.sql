SELECT commit.committer.name AS committer, sha, commit.committer.date AS timestamp
FROM repo_commits
WHERE commit.committer.name IN (SELECT commit.committer.name FROM repo_commits
                                WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) = 'nimbus-works/lattice')
ORDER BY timestamp, sha
