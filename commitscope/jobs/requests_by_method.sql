WITH s AS (SELECT log_file, line_no, string_split(line, ' ') AS f FROM access_log WHERE contains(line, 'POST'))
SELECT log_file, line_no, regexp_replace(f[4], '^\[', '') AS time, f[1] AS client, f[7] AS path,
       f[9] AS status, f[10] AS size FROM s
