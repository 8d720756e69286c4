WITH p AS (SELECT sha AS parent_sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo_name FROM repo_commits
           WHERE len(parents) > 0 AND (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL),
c AS (SELECT sha AS child_sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS child_repo_name, commit.committer.date AS ts,
             unnest(parents).sha AS parent_sha FROM repo_commits WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL),
l AS (SELECT p.repo_name, c.child_repo_name, p.parent_sha, c.child_sha,
             row_number() OVER (PARTITION BY p.repo_name, c.child_repo_name
                                ORDER BY c.ts, c.child_sha, p.parent_sha) AS rn
      FROM c JOIN p ON c.parent_sha = p.parent_sha WHERE p.repo_name <> c.child_repo_name)
SELECT repo_name, child_repo_name, parent_sha, child_sha FROM l WHERE rn = 1
