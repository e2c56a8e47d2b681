-- Ledger after upserting the mtimes of files copied by sync runs.
WITH m AS (SELECT *, (regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1) || regexp_replace(substr(marker_path, length(regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1)) + 1), '/{2,}', '/', 'g')) AS mp FROM sync_marks),
l AS (SELECT *, row_number() OVER (PARTITION BY mp ORDER BY written_at DESC, mark_id DESC) AS rn FROM m
      WHERE ends_with(mp, '.last-modified-time.txt')),
old AS (SELECT mp AS marker_path, (CASE WHEN regexp_full_match(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END) AS mtime_ms FROM l WHERE rn = 1),
req AS (SELECT request_id, coalesce(full_refresh, false) AS fr, CASE WHEN checkpoint IS NULL OR checkpoint = '' THEN NULL ELSE regexp_replace(checkpoint, '/+$', '') END AS ck FROM copy_requests WHERE mode = 'sync'),
u0 AS (SELECT r.ck || '/' || t.rel_path || '.last-modified-time.txt' AS marker_path, t.mtime_ms,
         row_number() OVER (PARTITION BY r.ck || '/' || t.rel_path || '.last-modified-time.txt' ORDER BY t.finished_at DESC, t.attempt DESC) AS rn
       FROM transfer_log t JOIN req r USING (request_id)
       WHERE t.action = 'copied' AND t.mtime_ms IS NOT NULL AND r.ck IS NOT NULL),
upd AS (SELECT marker_path, mtime_ms FROM u0 WHERE rn = 1)
SELECT o.marker_path, o.mtime_ms, false AS updated FROM old o
WHERE NOT EXISTS (SELECT 1 FROM req r WHERE r.fr AND r.ck IS NOT NULL AND starts_with(o.marker_path, r.ck || '/'))
  AND NOT EXISTS (SELECT 1 FROM upd WHERE upd.marker_path = o.marker_path)
UNION ALL
SELECT marker_path, mtime_ms, true FROM upd
