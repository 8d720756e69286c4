SELECT pair_id, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY side = 'ys', pos) - 1 AS INTEGER) AS idx, value
FROM paired_lists WHERE pos IS NOT NULL AND side IN ('xs', 'ys')
