SELECT sha, url, commit.committer.date AS committed_at,
       1570707029 - CAST(floor(epoch(commit.committer.date)) AS BIGINT) AS age
FROM repo_commits
