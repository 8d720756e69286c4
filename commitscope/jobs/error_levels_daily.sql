WITH m AS (SELECT line, regexp_extract(line, '^\[[A-Za-z]{3} ([A-Za-z]{3}) +([0-9]{1,2}) [0-9]{2}:[0-9]{2}:[0-9]{2} ([0-9]{4})\] \[([^\]]*)\]',
                                       ['mon', 'day', 'year', 'level']) AS x,
                  regexp_matches(line, '^\[[A-Za-z]{3} [A-Za-z]{3} +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}\] \[[^\]]*\]') AS ok
           FROM error_log),
d AS (SELECT line, CASE WHEN ok THEN CAST(try_strptime(x.year || ' ' || x.mon || ' ' || x.day, '%Y %b %d') AS DATE) END AS date,
             x.level AS level, ok FROM m)
SELECT CASE WHEN date IS NOT NULL THEN date END AS date, CASE WHEN date IS NOT NULL THEN level END AS level,
       count(*) AS lines, count(*) FILTER (WHERE contains(line, 'File does not exist')) AS missing_files
FROM d GROUP BY 1, 2
