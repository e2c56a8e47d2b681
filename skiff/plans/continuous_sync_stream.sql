-- Every distinct non-directory file version with its earliest listing.
SELECT path, mtime_ms, arg_min_null(size, (listed_at, entry_id)) AS size, min(listed_at) AS first_listed_at
FROM tree_entries WHERE NOT ends_with(path, '/') AND mtime_ms IS NOT NULL GROUP BY 1, 2
