-- Files and bytes per request and block-rounded weight.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
), req AS (SELECT *, regexp_replace(source_path, '/+$', '') AS src FROM copy_requests), ent AS (
  SELECT r.*, c.path, c.size, c.mtime_ms, ends_with(c.path, '/') AS is_dir,
         substr(c.path, length(r.src) + 2) AS rel_path
  FROM req r JOIN current c ON starts_with(c.path, r.src || '/') AND c.path <> r.src || '/'
)
SELECT request_id, (size // 102400 + 1) * 102400 AS weight, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(size) AS BIGINT) AS n_bytes
FROM ent WHERE NOT is_dir AND size IS NOT NULL GROUP BY 1, 2
