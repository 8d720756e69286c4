WITH e AS (SELECT list_id, arg_min_null(value, pos) AS a, arg_max_null(value, pos) AS b FROM number_lists
           WHERE pos IS NOT NULL GROUP BY 1)
SELECT list_id, CAST(v - a AS INTEGER) AS idx, v AS value
FROM e, range(a, b + 1) t(v) WHERE a IS NOT NULL AND b IS NOT NULL AND a <= b
