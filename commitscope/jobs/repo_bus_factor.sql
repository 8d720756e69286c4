WITH entries AS (
    SELECT DISTINCT nullif(regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$', 1), '') AS repo, sha, "commit".author.name AS author FROM repo_commits
), shares AS (
    SELECT repo, author, count(*) AS n FROM entries WHERE repo IS NOT NULL AND author IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY repo ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING) AS through,
           row_number() OVER (PARTITION BY repo ORDER BY n DESC, author) AS place, sum(n) OVER (PARTITION BY repo) AS commits
    FROM shares
)
SELECT repo, CAST(any_value(commits) AS BIGINT) AS commits, count(*) AS authors,
       min(place) FILTER (WHERE 2 * through > commits) AS bus_factor
FROM ranked GROUP BY repo
