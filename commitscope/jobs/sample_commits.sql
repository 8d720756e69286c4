SELECT sha, url, commit.committer.date AS committed_at FROM repo_commits
WHERE CAST(('0x' || substr(md5('42:' || sha), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
