-- Planned entries per target versus final statuses, for every logged request.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
), tg AS (
  SELECT request_id, destination AS dest FROM copy_requests WHERE mode <> 'fanout' AND destination IS NOT NULL
  UNION
  SELECT request_id, unnest(destinations) AS dest FROM copy_requests WHERE mode = 'fanout'
),
tgt AS (SELECT DISTINCT request_id, dest FROM tg WHERE dest IS NOT NULL),
fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, dest, rel_path
                                 ORDER BY attempt DESC, finished_at DESC, (action = 'copied') DESC, action DESC, bytes DESC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log WHERE dest IS NOT NULL)) WHERE rn = 1
),
lr AS (SELECT DISTINCT request_id FROM transfer_log),
ne AS (SELECT request_id, count(*) AS n FROM ent GROUP BY 1),
nt AS (SELECT request_id, count(*) AS n FROM tgt GROUP BY 1),
fa AS (SELECT request_id,
         count(*) FILTER (WHERE action IN ('copied', 'skipped', 'mkdir', 'vanished')) AS n_done,
         count(*) FILTER (WHERE action = 'failed') AS n_failed,
         coalesce(sum(bytes) FILTER (WHERE action = 'copied'), 0) AS bytes_copied
       FROM fin WHERE rn = 1 GROUP BY 1)
SELECT lr.request_id,
  CAST(coalesce(ne.n, 0) * coalesce(nt.n, 0) AS BIGINT) AS n_planned,
  CAST(coalesce(fa.n_done, 0) AS BIGINT) AS n_done,
  CAST(coalesce(fa.n_failed, 0) AS BIGINT) AS n_failed,
  CAST(coalesce(fa.bytes_copied, 0) AS BIGINT) AS bytes_copied,
  coalesce(fa.n_done, 0) >= coalesce(ne.n, 0) * coalesce(nt.n, 0) AS complete
FROM lr JOIN copy_requests r USING (request_id)
LEFT JOIN ne USING (request_id) LEFT JOIN nt USING (request_id) LEFT JOIN fa USING (request_id)
