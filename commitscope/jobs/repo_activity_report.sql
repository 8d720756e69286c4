WITH c AS (SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, * FROM repo_commits),
base AS (SELECT repo, count(*) AS commits, count(DISTINCT commit.committer.name) AS committers,
                min(commit.committer.date) AS first_commit, max(commit.committer.date) AS last_commit
         FROM c WHERE repo IS NOT NULL GROUP BY 1),
f AS (SELECT repo, unnest(files) AS f FROM c WHERE repo IS NOT NULL),
fe AS (SELECT repo, CASE WHEN strpos(f.filename, '.') = 0 THEN 'unknown'
                         ELSE regexp_extract(regexp_replace(f.filename, '\.+$', ''), '([^.]*)$', 1) END AS ext,
              f.changes AS ch FROM f WHERE f.filename IS NOT NULL),
fr AS (SELECT repo, count(*) AS files_changed, sum(ch) AS changes FROM fe GROUP BY 1),
te AS (SELECT repo, ext, row_number() OVER (PARTITION BY repo ORDER BY count(*) DESC, ext ASC) AS rn
       FROM fe GROUP BY repo, ext),
p AS (SELECT sha AS parent_sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo_name FROM repo_commits WHERE len(parents) > 0 AND (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL),
ch AS (SELECT sha AS child_sha, CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS child_repo_name, commit.committer.date AS ts, unnest(parents).sha AS parent_sha
       FROM repo_commits WHERE (CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) IS NOT NULL),
fp AS (SELECT DISTINCT p.repo_name, ch.child_repo_name FROM ch JOIN p ON ch.parent_sha = p.parent_sha
       WHERE p.repo_name <> ch.child_repo_name),
fl AS (SELECT repo, count(*) AS n FROM (SELECT repo_name AS repo FROM fp UNION ALL SELECT child_repo_name FROM fp) GROUP BY 1)
SELECT b.repo, b.commits, b.committers, CAST(coalesce(fr.files_changed, 0) AS BIGINT) AS files_changed,
       CAST(coalesce(fr.changes, 0) AS BIGINT) AS changes, b.first_commit, b.last_commit, te.ext AS top_extension,
       CAST(coalesce(fl.n, 0) AS BIGINT) AS fork_links
FROM base b LEFT JOIN fr ON fr.repo = b.repo LEFT JOIN te ON te.repo = b.repo AND te.rn = 1 LEFT JOIN fl ON fl.repo = b.repo
