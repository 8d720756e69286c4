WITH s AS (SELECT string_split(line, ' ') AS f FROM access_log)
SELECT coalesce(replace(f[1], '"', ''), '') AS client,
       coalesce(replace(regexp_replace(f[4], '^\[', ''), '"', ''), '') AS time,
       coalesce(replace(regexp_replace(f[6], '^"', ''), '"', ''), '') AS method,
       coalesce(replace(f[7], '"', ''), '') AS path, coalesce(replace(f[9], '"', ''), '') AS status,
       coalesce(replace(f[10], '"', ''), '') AS size
FROM s
