-- Sequential next-fit packing of each request's files, walked row by row.
WITH RECURSIVE current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
),
fw AS (SELECT request_id, rel_path, size, (size // 102400 + 1) * 102400 AS weight FROM ent WHERE NOT is_dir AND size IS NOT NULL),

caps AS (
  SELECT r.request_id,
    CASE WHEN coalesce(r.max_paths, 500) > 0 THEN coalesce(r.max_paths, 500) END AS p,
    CASE WHEN r.mode = 'remove' THEN 0 ELSE coalesce(r.max_bytes, 10737418240) END AS m,
    (SELECT max(weight) FROM fw WHERE fw.request_id = r.request_id) AS largest
  FROM copy_requests r
),
caps2 AS (SELECT request_id, p, CASE WHEN m > 0 THEN least(m, largest) WHEN m < 0 THEN largest END AS c FROM caps),
ord AS (
  SELECT fw.*, caps2.p, caps2.c,
    row_number() OVER (PARTITION BY fw.request_id ORDER BY weight, md5(rel_path), rel_path) AS rn
  FROM fw JOIN caps2 USING (request_id)
),
walk AS (
  SELECT request_id, rn, rel_path, weight, size, p, c,
    CASE WHEN c IS NOT NULL AND weight > c THEN 1 ELSE 0 END AS bin, weight AS u, 1 AS n
  FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.request_id, o.rn, o.rel_path, o.weight, o.size, o.p, o.c,
    CASE WHEN (o.c IS NOT NULL AND w.u + o.weight > o.c) OR (o.p IS NOT NULL AND w.n >= o.p) THEN w.bin + 1 ELSE w.bin END,
    CASE WHEN (o.c IS NOT NULL AND w.u + o.weight > o.c) OR (o.p IS NOT NULL AND w.n >= o.p) THEN o.weight ELSE w.u + o.weight END,
    CASE WHEN (o.c IS NOT NULL AND w.u + o.weight > o.c) OR (o.p IS NOT NULL AND w.n >= o.p) THEN 1 ELSE w.n + 1 END
  FROM walk w JOIN ord o ON o.request_id = w.request_id AND o.rn = w.rn + 1
)
SELECT request_id, rel_path, weight, CAST(bin AS INTEGER) AS bin FROM walk
