WITH changes AS (
    SELECT nullif(regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$', 1), '') AS repo, sha, url,
           "commit".committer.date AS valid_from, unnest(files) AS f, unnest(range(len(files))) AS place
    FROM repo_commits
), last AS (
    SELECT *, f.filename AS filename FROM changes WHERE repo IS NOT NULL AND valid_from IS NOT NULL AND f.filename IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo, f.filename, valid_from ORDER BY sha DESC, url DESC, place DESC) = 1
), ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY repo, filename ORDER BY valid_from) AS valid_to FROM last
)
SELECT repo, filename, valid_from, valid_to, sha, f.sha AS file_sha
FROM ended WHERE f.status IS NULL OR NOT contains(f.status, 'removed')
