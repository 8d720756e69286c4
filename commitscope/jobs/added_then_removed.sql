WITH f AS (SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repository, commit.committer.date AS ts, sha, i AS pos,
                  files[i].filename AS filename, files[i].status AS status
           FROM repo_commits, range(1, len(files) + 1) t(i)),
e AS (SELECT * FROM f WHERE repository IS NOT NULL AND filename IS NOT NULL AND status IS NOT NULL),
n AS (SELECT *, min(CASE WHEN contains(status, 'removed') THEN struct_pack(t := ts, s := sha, p := pos) END)
                OVER (PARTITION BY repository, filename ORDER BY ts, sha, pos
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt FROM e)
SELECT repository, filename, ts AS added_at, nxt.t AS removed_at FROM n
WHERE contains(status, 'added') AND nxt IS NOT NULL AND nxt.t < ts + INTERVAL 24 HOURS
