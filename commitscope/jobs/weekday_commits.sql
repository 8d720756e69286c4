SELECT CAST(dayofweek(CAST(timezone('UTC', commit.committer.date) AS DATE)) + 1 AS INTEGER) AS day,
       count(*) AS commits_per_day
FROM repo_commits GROUP BY 1
