-- What each move request removes: confirmed files, then directories with nothing left below.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
),
m AS (SELECT * FROM ent WHERE mode = 'move'),
conf AS (SELECT DISTINCT request_id, rel_path FROM transfer_log WHERE action = 'copied'),
f AS (SELECT m.request_id, m.path, m.rel_path, m.is_dir,
             EXISTS (SELECT 1 FROM conf WHERE conf.request_id = m.request_id AND conf.rel_path = m.rel_path) AS removed
      FROM m WHERE NOT m.is_dir),
d AS (SELECT request_id, path, rel_path, is_dir FROM m WHERE is_dir
      UNION ALL SELECT DISTINCT request_id, src || '/', '', true FROM m)
SELECT request_id, rel_path, is_dir, removed FROM f
UNION ALL
SELECT d.request_id, d.rel_path, d.is_dir,
       NOT EXISTS (SELECT 1 FROM f WHERE f.request_id = d.request_id AND NOT f.removed AND starts_with(f.path, d.path))
FROM d
