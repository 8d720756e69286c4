WITH n AS (SELECT p.sha AS sha, count(*) AS n FROM (SELECT unnest(parents) AS p FROM repo_commits) GROUP BY 1),
m AS (SELECT sha, count(*) AS m FROM repo_commits GROUP BY 1)
SELECT m.sha, m.m * n.n AS times_parent FROM m JOIN n ON m.sha = n.sha WHERE m.m * n.n > 1
