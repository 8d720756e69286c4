WITH h AS (SELECT hour(timezone('UTC', commit.committer.date)) AS h FROM repo_commits)
SELECT CASE WHEN h BETWEEN 5 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS part, count(*) AS commits
FROM h GROUP BY 1 ORDER BY commits DESC, part ASC LIMIT 1
