SELECT list_id, arg_min(value, pos) FILTER (WHERE value IS NOT NULL AND pos IS NOT NULL AND value % 4 = 0) AS value
FROM number_lists GROUP BY 1
