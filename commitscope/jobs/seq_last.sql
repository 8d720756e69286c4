SELECT list_id, arg_max_null(value, pos) FILTER (WHERE pos IS NOT NULL) AS last FROM number_lists GROUP BY 1
