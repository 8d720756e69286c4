WITH d AS (SELECT CAST(floor(epoch(commit.committer.date)) AS BIGINT)
                  - CAST(floor(epoch(commit.author.date)) AS BIGINT) AS v FROM repo_commits)
SELECT count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM d WHERE v IS NOT NULL
