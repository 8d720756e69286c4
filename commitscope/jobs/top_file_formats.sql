WITH f AS (SELECT nullif(regexp_extract(unnest(files).filename, '\.([A-Za-z0-9_]+)$', 1), '') AS extension
           FROM repo_commits)
SELECT extension, count(*) AS files FROM f WHERE extension IS NOT NULL
GROUP BY 1 ORDER BY files DESC, extension ASC LIMIT 5
