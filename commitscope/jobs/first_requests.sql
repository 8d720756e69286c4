WITH g AS (SELECT log_file, line_no, line FROM access_log WHERE contains(line, 'GET')
           ORDER BY log_file, line_no LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY log_file, line_no) AS INTEGER) AS ord, log_file, line_no,
       CASE WHEN len(string_split(line, '"')) >= 3 THEN string_split(line, '"')[2] END AS request
FROM g
