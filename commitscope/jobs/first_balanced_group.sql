WITH p AS (SELECT list_id, arg_min(coalesce(value, 0), pos) AS h, sum(coalesce(value, 0)) AS s, count(*) AS n
           FROM number_lists WHERE pos IS NOT NULL GROUP BY 1)
SELECT CAST(arg_min(n, list_id) AS BIGINT) AS length FROM p WHERE h = s - h
