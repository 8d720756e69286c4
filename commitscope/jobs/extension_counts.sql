WITH f AS (SELECT unnest(files).filename AS fn FROM repo_commits)
SELECT CASE WHEN strpos(fn, '.') = 0 THEN 'unknown'
            ELSE regexp_extract(regexp_replace(fn, '\.+$', ''), '([^.]*)$', 1) END AS extension,
       count(*) AS files
FROM f WHERE fn IS NOT NULL GROUP BY 1
