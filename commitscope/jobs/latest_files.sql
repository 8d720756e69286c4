WITH f AS (
  SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, sha, commit.committer.date AS committed_at, i - 1 AS file_pos,
         files[i].filename AS filename, files[i].status AS status, files[i].additions AS additions,
         files[i].deletions AS deletions, files[i].changes AS changes
  FROM repo_commits, range(1, len(files) + 1) t(i)),
r AS (SELECT *, row_number() OVER (PARTITION BY repo, filename
                                   ORDER BY committed_at DESC, sha DESC, file_pos DESC) AS rn
      FROM f WHERE repo IS NOT NULL)
SELECT repo, filename, sha, committed_at, status, additions, deletions, changes FROM r WHERE rn = 1
