SELECT list_id, coalesce(bool_and(value % 2 = 0), true) AS all_match FROM number_lists GROUP BY 1
