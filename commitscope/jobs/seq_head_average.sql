WITH k AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS r
           FROM number_lists WHERE pos IS NOT NULL AND value > 2)
SELECT l.list_id, CAST(coalesce(CAST(trunc(sum(k.value) / count(k.value)) AS BIGINT), 0) AS BIGINT) AS average
FROM (SELECT DISTINCT list_id FROM number_lists) l LEFT JOIN k ON k.list_id = l.list_id AND k.r <= 5
GROUP BY 1
