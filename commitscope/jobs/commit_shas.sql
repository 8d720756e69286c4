SELECT sha FROM repo_commits
