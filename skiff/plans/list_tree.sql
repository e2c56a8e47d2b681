-- Current listing as a manifest: latest row per path, rel_path below the root and its depth.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries) WHERE rn = 1
)
SELECT root, path, substr(path, length(root) + 1) AS rel_path, ends_with(path, '/') AS is_dir, size, mtime_ms,
       CAST(length(regexp_replace(substr(path, length(root) + 1), '/$', '')) - length(replace(regexp_replace(substr(path, length(root) + 1), '/$', ''), '/', '')) AS INTEGER) AS depth
FROM current WHERE starts_with(path, root) AND path <> root
