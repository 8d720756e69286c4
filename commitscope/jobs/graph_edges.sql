WITH e AS (SELECT DISTINCT CASE WHEN regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS r, commit.committer.name AS c FROM repo_commits)
SELECT CAST(CASE WHEN CAST(CAST(('0x' || substr(md5(ltrim(md5(r), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(r), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) >= 9223372036854775808 THEN CAST(CAST(('0x' || substr(md5(ltrim(md5(r), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(r), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) - 18446744073709551616 ELSE CAST(CAST(('0x' || substr(md5(ltrim(md5(r), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(r), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) END AS BIGINT) AS src, CAST(CASE WHEN CAST(CAST(('0x' || substr(md5(ltrim(md5(c), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(c), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) >= 9223372036854775808 THEN CAST(CAST(('0x' || substr(md5(ltrim(md5(c), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(c), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) - 18446744073709551616 ELSE CAST(CAST(('0x' || substr(md5(ltrim(md5(c), '0')), 1, 12) || '3' || substr(md5(ltrim(md5(c), '0')), 14, 3)) AS UBIGINT) AS HUGEINT) END AS BIGINT) AS dst, 'edge' AS attr FROM e WHERE r IS NOT NULL AND c IS NOT NULL
