WITH f AS (SELECT unnest(files).filename AS fn FROM repo_commits),
e AS (SELECT CASE WHEN ends_with(fn, '.java') THEN 'java' WHEN ends_with(fn, '.scala') THEN 'scala' END AS extension
      FROM f)
SELECT extension, CAST(row_number() OVER (PARTITION BY extension) AS BIGINT) AS count
FROM e WHERE extension IS NOT NULL
