-- Files and bytes below every directory prefix of the current listing, roots included.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
),
dirs AS (
  SELECT DISTINCT root, root AS dir FROM current
  UNION
  SELECT DISTINCT root, substr(path, 1, i) AS dir FROM (SELECT root, path, unnest(range(1, length(path) + 1)) AS i FROM current)
  WHERE substr(path, i, 1) = '/' AND i > length(root)
)
SELECT d.root, d.dir, CAST(count(c.path) AS BIGINT) AS n_files, CAST(coalesce(sum(c.size), 0) AS BIGINT) AS n_bytes
FROM dirs d LEFT JOIN current c ON NOT ends_with(c.path, '/') AND starts_with(c.path, d.dir)
GROUP BY 1, 2
