SELECT count(*) AS commits FROM repo_commits
