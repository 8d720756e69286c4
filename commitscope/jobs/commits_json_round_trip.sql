SELECT sha, url, commit.committer.date AS committed_at, commit.message AS message,
       CAST(len(parents) AS BIGINT) AS n_parents, CAST(len(files) AS BIGINT) AS n_files, stats.total AS total,
       CAST(coalesce(list_sum(list_transform(files, lambda f: coalesce(length(f.patch), 0))), 0) AS BIGINT) AS patch_chars
FROM repo_commits
