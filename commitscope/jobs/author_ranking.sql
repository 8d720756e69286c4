WITH c AS (SELECT commit.author.name AS author, count(*) AS commits FROM repo_commits GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY commits DESC, lower(author) ASC, author ASC) - 1 AS BIGINT) AS rank,
       author, commits
FROM c
