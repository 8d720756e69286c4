SELECT commit.committer.name AS committer, count(*) AS commits, count(DISTINCT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END) AS repos,
       min(commit.committer.date) AS first_commit, max(commit.committer.date) AS last_commit,
       CAST(sum(coalesce(stats.additions, 0)) AS BIGINT) AS additions,
       CAST(sum(coalesce(stats.deletions, 0)) AS BIGINT) AS deletions,
       count(*) FILTER (WHERE starts_with(commit.message, 'Revert')) AS reverts,
       count(DISTINCT CAST(timezone('UTC', commit.committer.date) AS DATE)) AS active_days
FROM repo_commits WHERE commit.committer.name IS NOT NULL GROUP BY 1
