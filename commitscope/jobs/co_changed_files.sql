WITH changes AS (
    SELECT DISTINCT nullif(regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$', 1), '') AS repo, sha, unnest(files).filename AS file FROM repo_commits
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY repo, file) AS commits FROM changes WHERE repo IS NOT NULL AND file IS NOT NULL
)
SELECT a.repo, a.file AS file_a, b.file AS file_b, count(*) AS together,
       any_value(a.commits) AS commits_a, any_value(b.commits) AS commits_b
FROM kept a JOIN kept b ON a.repo = b.repo AND a.sha = b.sha AND a.file < b.file
GROUP BY a.repo, a.file, b.file HAVING count(*) >= 3
