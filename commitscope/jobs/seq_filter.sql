SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY pos) - 1 AS INTEGER) AS idx, value
FROM number_lists WHERE pos IS NOT NULL AND value IS NOT NULL AND value % 2 = 0
