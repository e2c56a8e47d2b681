-- Deletion phase of every entry of each remove request, then its root.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
),
e AS (SELECT request_id, rel_path, is_dir,
        CASE WHEN is_dir THEN length(rel_path) - length(replace(rel_path, '/', '')) END AS dd FROM ent WHERE mode = 'remove'),
e2 AS (SELECT *, CAST(CASE WHEN is_dir THEN 1 + max(dd) OVER (PARTITION BY request_id) - dd ELSE 0 END AS INTEGER) AS phase FROM e),
top AS (SELECT request_id, CAST(max(phase) + 1 AS INTEGER) AS ph FROM e2 GROUP BY 1)
SELECT request_id, rel_path, is_dir, phase, true AS found FROM e2
UNION ALL
SELECT r.request_id, '', true, t.ph, t.ph IS NOT NULL FROM copy_requests r LEFT JOIN top t USING (request_id) WHERE r.mode = 'remove'
