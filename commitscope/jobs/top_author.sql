SELECT commit.author.name AS author, count(*) AS commits FROM repo_commits
WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) = 'nimbus-works/lattice'
GROUP BY 1 ORDER BY commits DESC, author ASC LIMIT 1
