WITH RECURSIVE own AS (
    SELECT DISTINCT nullif(regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$', 1), '') AS repo, sha FROM repo_commits
), links AS (
    SELECT DISTINCT sha, parent FROM (SELECT sha, unnest(parents).sha AS parent FROM repo_commits)
    WHERE parent IN (SELECT sha FROM repo_commits)
), pairs AS (
    SELECT DISTINCT p.repo AS repo_name, c.repo AS child_repo_name
    FROM own c JOIN links l ON c.sha = l.sha JOIN own p ON p.sha = l.parent
    WHERE p.repo <> c.repo AND p.sha IN (SELECT sha FROM links UNION SELECT sha FROM repo_commits WHERE len(parents) > 0)
), history AS (
    SELECT repo, sha FROM own WHERE repo IS NOT NULL
    UNION
    SELECT h.repo, l.parent FROM history h JOIN links l ON h.sha = l.sha
), sizes AS (
    SELECT repo, count(*) AS n FROM history GROUP BY repo
), common AS (
    SELECT repo_name, child_repo_name, count(*) AS shared
    FROM pairs JOIN history p ON p.repo = repo_name JOIN history c ON c.repo = child_repo_name AND c.sha = p.sha
    GROUP BY ALL
)
SELECT repo_name, child_repo_name, c.n - shared AS ahead, p.n - shared AS behind, shared
FROM common JOIN sizes p ON p.repo = repo_name JOIN sizes c ON c.repo = child_repo_name
