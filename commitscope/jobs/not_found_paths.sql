WITH s AS (SELECT string_split(line, ' ') AS f FROM access_log)
SELECT f[7] AS path, count(*) AS requests, count(DISTINCT f[1]) AS clients FROM s
WHERE regexp_full_match(f[9], '[0-9]{1,18}') AND CAST(f[9] AS BIGINT) = 404 GROUP BY 1
