SELECT list_id, pos, value + 2 AS value FROM number_lists WHERE pos IS NOT NULL
