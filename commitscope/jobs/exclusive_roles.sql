WITH a AS (SELECT DISTINCT commit.author.name AS name FROM repo_commits WHERE commit.author.name IS NOT NULL),
o AS (SELECT DISTINCT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) END AS name FROM repo_commits WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) END) IS NOT NULL)
(SELECT name FROM a EXCEPT SELECT name FROM o) UNION ALL (SELECT name FROM o EXCEPT SELECT name FROM a)
