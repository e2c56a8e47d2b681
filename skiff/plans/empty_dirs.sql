-- Current directories that no other current path starts with.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
)
SELECT d.root, d.path FROM current d
WHERE ends_with(d.path, '/') AND NOT EXISTS (SELECT 1 FROM current c WHERE c.path <> d.path AND starts_with(c.path, d.path))
