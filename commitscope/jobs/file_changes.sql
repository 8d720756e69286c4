SELECT sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, commit.committer.date AS committed_at,
       CAST(i - 1 AS INTEGER) AS file_pos, files[i].filename AS filename, files[i].status AS status,
       files[i].additions AS additions, files[i].deletions AS deletions, files[i].changes AS changes
FROM repo_commits, range(1, len(files) + 1) t(i)
