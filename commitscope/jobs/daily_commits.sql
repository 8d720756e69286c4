SELECT to_timestamp(d * 86400) AS window_start, strftime(to_timestamp(d * 86400), '%d-%m-%Y') AS date,
       count(*) AS count
FROM (SELECT CAST(floor(epoch(commit.committer.date) / 86400) AS BIGINT) AS d FROM repo_commits)
GROUP BY d
