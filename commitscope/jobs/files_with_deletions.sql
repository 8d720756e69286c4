SELECT f.filename FROM (SELECT unnest(files) AS f FROM repo_commits)
WHERE f.deletions > 30 AND f.filename IS NOT NULL
