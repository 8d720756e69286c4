SELECT CAST(dayofweek(CAST(timezone('UTC', commit.committer.date) AS DATE)) + 1 AS INTEGER) AS day,
       CAST(hour(timezone('UTC', commit.committer.date)) AS INTEGER) AS hour, count(*) AS commits
FROM repo_commits GROUP BY 1, 2
