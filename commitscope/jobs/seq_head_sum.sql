WITH k AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS r
           FROM number_lists WHERE pos IS NOT NULL AND value > 25)
SELECT l.list_id, CAST(coalesce(sum(k.value), 0) AS BIGINT) AS sum
FROM (SELECT DISTINCT list_id FROM number_lists) l LEFT JOIN k ON k.list_id = l.list_id AND k.r <= 10
GROUP BY 1
