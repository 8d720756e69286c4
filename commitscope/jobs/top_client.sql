SELECT count(*) AS requests, string_split(line, ' ')[1] AS client FROM access_log WHERE contains(line, 'POST')
GROUP BY 2 ORDER BY requests DESC, client DESC LIMIT 1
