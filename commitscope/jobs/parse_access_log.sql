WITH s AS (SELECT log_file, line_no, string_split(line, ' ') AS f FROM access_log)
SELECT log_file, line_no, f[1] AS client, regexp_replace(f[4], '^\[', '') AS time,
       regexp_replace(f[6], '^"', '') AS method, f[7] AS path, f[9] AS status, f[10] AS size,
       try_strptime(regexp_replace(f[4], '^\[', '') || ' ' || regexp_replace(f[5], '\]$', ''),
                    '%d/%b/%Y:%H:%M:%S %z') AS ts,
       CASE WHEN regexp_full_match(f[9], '[0-9]{1,18}') THEN CAST(f[9] AS BIGINT) END AS status_code,
       CASE WHEN regexp_full_match(f[10], '[0-9]{1,18}') THEN CAST(f[10] AS BIGINT) END AS bytes,
       coalesce(NOT (len(f) = 10 AND starts_with(f[4], '[') AND starts_with(f[6], '"') AND ends_with(f[8], '"')), true)
         AS malformed
FROM s
