WITH v AS (SELECT DISTINCT name, kind FROM (
  SELECT commit.committer.name AS name, 'developer' AS kind FROM repo_commits
  UNION ALL SELECT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS name, 'repository' AS kind FROM repo_commits) WHERE name IS NOT NULL)
SELECT CAST(CASE WHEN CAST(CAST(('0x' || substr(md5(ltrim(md5(name), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(name), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) >= 9223372036854775808 THEN CAST(CAST(('0x' || substr(md5(ltrim(md5(name), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(name), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) - 18446744073709551616 ELSE CAST(CAST(('0x' || substr(md5(ltrim(md5(name), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(name), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) END AS BIGINT) AS id, name, kind FROM v
