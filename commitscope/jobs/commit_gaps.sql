WITH r AS (SELECT commit.committer.name AS name, commit.committer.date AS date, sha,
                  CAST(timezone('UTC', commit.committer.date) AS DATE) AS d FROM repo_commits)
SELECT name, date,
       CAST(coalesce(d - lag(d) OVER (PARTITION BY name ORDER BY date, sha), 0) AS INTEGER) AS time_diff
FROM r
