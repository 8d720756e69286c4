WITH s AS (SELECT string_split(line, ' ') AS f FROM access_log WHERE contains(line, 'POST'))
SELECT f[1] AS client, f[7] AS path FROM s
ORDER BY CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN CAST(f[10] AS HUGEINT) ELSE 0 END DESC,
         coalesce(f[1], '') || ',' || coalesce(f[7], '') ASC
LIMIT 1
