-- Files of sync requests whose checkpoint marker is missing or holds another mtime.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
), files AS (
  SELECT e.request_id, e.rel_path, e.mtime_ms, e.size, coalesce(e.full_refresh, false) AS refresh,
         CASE WHEN (CASE WHEN checkpoint IS NULL OR checkpoint = '' THEN NULL ELSE regexp_replace(checkpoint, '/+$', '') END) IS NOT NULL THEN (CASE WHEN checkpoint IS NULL OR checkpoint = '' THEN NULL ELSE regexp_replace(checkpoint, '/+$', '') END) || '/' || e.rel_path || '.last-modified-time.txt' END AS marker_path
  FROM ent e WHERE e.mode = 'sync' AND NOT e.is_dir
),
marks AS (SELECT (regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1) || regexp_replace(substr(marker_path, length(regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1)) + 1), '/{2,}', '/', 'g')) AS marker_path, (CASE WHEN regexp_full_match(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END) AS val FROM sync_marks),
cls AS (
  SELECT f.*,
    EXISTS (SELECT 1 FROM marks m WHERE m.marker_path = f.marker_path) AS has_marker,
    EXISTS (SELECT 1 FROM marks m WHERE m.marker_path = f.marker_path AND m.val = f.mtime_ms) AS equal
  FROM files f
),
st AS (
  SELECT *, CASE WHEN NOT refresh AND has_marker AND equal THEN 'unchanged'
                 WHEN NOT has_marker THEN 'new' ELSE 'modified' END AS state
  FROM cls
)
SELECT request_id, rel_path, mtime_ms, CASE WHEN refresh THEN 'refresh' ELSE state END AS change
FROM st WHERE refresh OR state <> 'unchanged'
