SELECT DISTINCT sha, created_at, continent FROM commit_geo
