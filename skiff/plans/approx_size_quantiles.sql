-- Value of rank floor(q * (n - 1)) of current file sizes per root, for q = 0.5, 0.9, 0.99.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
),
s AS (SELECT root, list_sort(list(size)) AS v, count(*) AS n FROM current
      WHERE NOT ends_with(path, '/') AND size IS NOT NULL GROUP BY root)
SELECT root, v[CAST(floor(0.5 * (n - 1)) AS BIGINT) + 1] AS p50, v[CAST(floor(0.9 * (n - 1)) AS BIGINT) + 1] AS p90,
  v[CAST(floor(0.99 * (n - 1)) AS BIGINT) + 1] AS p99
FROM s
