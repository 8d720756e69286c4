SELECT commit.author.name AS author,
       CAST(sum(coalesce(stats.total, 0)) AS BIGINT) AS total,
       CAST(sum(coalesce(stats.additions, 0)) AS BIGINT) AS additions,
       CAST(sum(coalesce(stats.deletions, 0)) AS BIGINT) AS deletions
FROM repo_commits
WHERE commit.author.name IN (SELECT commit.author.name FROM repo_commits
                             WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) = 'nimbus-works/lattice')
GROUP BY 1
