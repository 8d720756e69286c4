SELECT list_id, CAST(idx AS INTEGER) AS idx, value FROM (
  SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos) - 1 AS idx
  FROM number_lists WHERE pos IS NOT NULL) WHERE idx < 10
