WITH RECURSIVE nodes AS (SELECT DISTINCT sha FROM repo_commits),
e AS (SELECT DISTINCT r.sha AS child, p.sha AS parent FROM repo_commits r, unnest(r.parents) t(p)
      WHERE p.sha IN (SELECT sha FROM nodes)),
d(sha, depth) AS (SELECT sha, 0 FROM nodes WHERE sha NOT IN (SELECT child FROM e)
                  UNION SELECT e.child, d.depth + 1 FROM d JOIN e ON e.parent = d.sha),
m AS (SELECT sha, min(depth) AS depth FROM d GROUP BY 1),
np AS (SELECT child AS sha, count(*) AS n FROM e GROUP BY 1)
SELECT n.sha, CAST(m.depth AS BIGINT) AS depth, CAST(coalesce(np.n, 0) AS BIGINT) AS n_parents
FROM nodes n LEFT JOIN m ON m.sha = n.sha LEFT JOIN np ON np.sha = n.sha
