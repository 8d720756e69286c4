SELECT CAST(row_number() OVER (ORDER BY list_id, pos) - 1 AS BIGINT) AS idx, list_id, value
FROM number_lists WHERE pos IS NOT NULL
