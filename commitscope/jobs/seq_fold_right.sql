WITH v AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos) - 1 AS i
           FROM number_lists WHERE pos IS NOT NULL AND value IS NOT NULL),
a AS (SELECT list_id, count(*) AS n, sum(CASE WHEN i % 2 = 0 THEN value ELSE -value END) AS alt FROM v GROUP BY 1)
SELECT l.list_id, CAST(CASE WHEN a.n IS NULL THEN -8
                            ELSE (CASE WHEN a.n % 2 = 0 THEN -8 ELSE 8 END) + a.alt END AS BIGINT) AS result
FROM (SELECT DISTINCT list_id FROM number_lists) l LEFT JOIN a ON a.list_id = l.list_id
