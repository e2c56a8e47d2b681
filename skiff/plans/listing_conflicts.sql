-- Files listed with more than one (size, mtime) version.
SELECT path, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (size, mtime_ms)) AS BIGINT) AS n_versions,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
FROM tree_entries WHERE NOT ends_with(path, '/') GROUP BY path HAVING count(DISTINCT (size, mtime_ms)) > 1
