SELECT list_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS sum FROM number_lists GROUP BY 1
