-- Ten largest current files per root.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
),
r AS (SELECT root, path, size, row_number() OVER (PARTITION BY root ORDER BY size DESC, path) AS rank
      FROM current WHERE NOT ends_with(path, '/') AND size IS NOT NULL)
SELECT root, CAST(rank AS INTEGER) AS rank, path, size FROM r WHERE rank <= 10
