SELECT sha, url, CAST(floor(epoch(commit.committer.date)) AS BIGINT)
                 - CAST(floor(epoch(commit.author.date)) AS BIGINT) AS commit_time_diff
FROM repo_commits
