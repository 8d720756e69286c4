SELECT commit.committer.name AS committer, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo,
       CAST(sum(stats.total) AS BIGINT) AS total, CAST(sum(stats.additions) AS BIGINT) AS additions,
       CAST(sum(stats.deletions) AS BIGINT) AS deletions
FROM repo_commits WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL GROUP BY 1, 2
