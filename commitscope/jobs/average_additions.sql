SELECT CAST(coalesce(CAST(trunc(sum(stats.additions) / nullif(count(*), 0)) AS BIGINT), 0) AS BIGINT)
       AS average_additions
FROM repo_commits WHERE stats IS NOT NULL
