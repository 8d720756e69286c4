WITH k AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos) - 1 AS k
           FROM number_lists WHERE pos IS NOT NULL)
SELECT list_id, CAST(2 * k + c AS INTEGER) AS idx, value FROM k, range(0, 2) t(c)
