SELECT list_id, CAST(-8 - coalesce(sum(value) FILTER (WHERE pos IS NOT NULL), 0) AS BIGINT) AS result
FROM number_lists GROUP BY 1
