WITH m AS (
  SELECT commit.author.name AS author, regexp_replace(commit.message, '(Revert)+$', '') AS body
  FROM repo_commits WHERE starts_with(commit.message, 'Revert')),
s AS (SELECT author, CAST((length(body) - length(replace(body, 'Revert', ''))) / 6 AS BIGINT) AS streak FROM m),
g AS (SELECT author, streak, count(*) AS n FROM s GROUP BY 1, 2),
b AS (SELECT author, max(streak) AS longest FROM g GROUP BY 1)
SELECT b.author, b.longest, CASE WHEN b.longest = 0 THEN 0 ELSE g.n END AS frequency
FROM b JOIN g ON g.author IS NOT DISTINCT FROM b.author AND g.streak = b.longest
