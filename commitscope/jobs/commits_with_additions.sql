SELECT sha FROM repo_commits WHERE stats.additions >= 20
