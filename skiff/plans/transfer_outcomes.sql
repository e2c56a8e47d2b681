-- Final row per request, target and entry, resolving retries and repeated rows.
WITH fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, dest, rel_path
                                 ORDER BY attempt DESC, finished_at DESC, (action = 'copied') DESC, action DESC, bytes DESC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log )) WHERE rn = 1
),
n AS (SELECT request_id, dest, rel_path, CAST(count(*) AS BIGINT) AS n_rows, max(attempt) AS attempts
      FROM (SELECT DISTINCT * FROM transfer_log) GROUP BY ALL)
SELECT f.request_id, f.dest, f.rel_path, f.action, f.bytes, CAST(n.attempts AS INTEGER) AS attempts, n.n_rows, f.finished_at
FROM fin f JOIN n ON f.request_id = n.request_id AND f.dest IS NOT DISTINCT FROM n.dest AND f.rel_path = n.rel_path
WHERE f.rn = 1
