WITH f AS (SELECT sha, unnest(files) AS f FROM repo_commits WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) = 'lattice')
SELECT f.filename AS filename, list_sort(list(sha)) AS shas, CAST(sum(f.changes) AS BIGINT) AS total,
       CAST(sum(f.additions) AS BIGINT) AS additions, CAST(sum(f.deletions) AS BIGINT) AS deletions
FROM f WHERE f.filename IS NOT NULL GROUP BY 1
