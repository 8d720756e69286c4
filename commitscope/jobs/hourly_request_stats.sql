WITH s AS (SELECT string_split(line, ' ') AS f FROM access_log),
p AS (SELECT f[1] AS client, regexp_replace(f[6], '^"', '') AS method,
             try_strptime(regexp_replace(f[4], '^\[', '') || ' ' || regexp_replace(f[5], '\]$', ''),
                          '%d/%b/%Y:%H:%M:%S %z') AS ts,
             CASE WHEN regexp_full_match(f[9], '[0-9]{1,18}') THEN CAST(f[9] AS BIGINT) END AS status_code,
             CASE WHEN regexp_full_match(f[10], '[0-9]{1,18}') THEN CAST(f[10] AS BIGINT) END AS bytes FROM s)
SELECT to_timestamp(CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE method = 'POST') AS posts, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors, count(DISTINCT client) AS clients
FROM p WHERE ts IS NOT NULL GROUP BY 1
