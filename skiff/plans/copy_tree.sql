-- Entries each copy request creates: every file and every empty directory.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
), cre AS (
  SELECT e.* FROM ent e
  WHERE NOT e.is_dir OR NOT EXISTS (SELECT 1 FROM current c WHERE c.path <> e.path AND starts_with(c.path, e.path))
)
SELECT request_id, rel_path, regexp_replace(destination, '/+$', '') || '/' || rel_path AS target_path, is_dir,
       CASE WHEN is_dir THEN 0 ELSE size END AS bytes, mtime_ms
FROM cre WHERE mode = 'copy' AND destination IS NOT NULL AND destination <> '' AND NOT contains(destination, '{0}')
