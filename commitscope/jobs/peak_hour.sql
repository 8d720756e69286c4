SELECT hour, files FROM (
  SELECT CAST(hour(timezone('UTC', commit.committer.date)) AS INTEGER) AS hour,
         CAST(sum(len(list_filter(files, lambda f: ends_with(f.filename, '.js')))) AS BIGINT) AS files
  FROM repo_commits GROUP BY 1)
ORDER BY files DESC, hour ASC LIMIT 1
