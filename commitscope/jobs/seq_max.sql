SELECT list_id, CAST(coalesce(max(value), -2147483648) AS BIGINT) AS max FROM number_lists GROUP BY 1
