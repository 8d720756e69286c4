WITH s AS (SELECT pair_id, side, value, row_number() OVER (PARTITION BY pair_id, side ORDER BY pos) - 1 AS idx
           FROM paired_lists WHERE pos IS NOT NULL)
SELECT x.pair_id, CAST(x.idx AS INTEGER) AS idx, x.value AS x, y.value AS y
FROM s x JOIN s y ON x.pair_id = y.pair_id AND x.idx = y.idx AND x.side = 'xs' AND y.side = 'ys'
