-- Copies of staging runs that are current, outdated, missing or left over from deleted files.
WITH files AS (
  SELECT path, mtime_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn FROM tree_entries
  ) WHERE rn = 1 AND NOT ends_with(path, '/')
), req AS (
  SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests
  WHERE mode IN ('copy', 'sync', 'fanout') AND request_id IN (SELECT request_id FROM transfer_log)
), targets AS (
  SELECT DISTINCT request_id, src, dest FROM (
    SELECT request_id, src, unnest(CASE WHEN mode = 'fanout' THEN destinations ELSE [destination] END) AS dest FROM req
  ) WHERE dest <> ''
), wanted AS (
  SELECT request_id, dest, substr(path, length(src) + 2) AS rel_path, mtime_ms, true AS listed
  FROM targets JOIN files ON starts_with(path, src || '/')
), copies AS (
  SELECT request_id, dest, rel_path, mtime_ms, true AS copied FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY request_id, dest, rel_path ORDER BY finished_at DESC, attempt DESC, mtime_ms DESC NULLS LAST) AS rn
    FROM transfer_log l SEMI JOIN targets USING (request_id, dest) WHERE action IN ('copied', 'skipped')
  ) WHERE rn = 1
)
SELECT request_id, dest, rel_path,
       CASE WHEN listed IS NULL THEN 'orphan' WHEN copied IS NULL THEN 'missing'
            WHEN c.mtime_ms = w.mtime_ms THEN 'current' ELSE 'outdated' END AS state,
       c.mtime_ms AS copied_mtime_ms, w.mtime_ms AS source_mtime_ms
FROM wanted w FULL JOIN copies c USING (request_id, dest, rel_path)
