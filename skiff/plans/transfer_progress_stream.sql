-- Files and bytes copied so far per request, and its latest status time.
WITH p AS (
  SELECT request_id, dest, rel_path, arg_max_null(bytes, (attempt, bytes)) AS bytes FROM transfer_log WHERE action = 'copied' GROUP BY ALL
),
a AS (SELECT request_id, CAST(count(*) AS BIGINT) AS n_copied, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_copied FROM p GROUP BY 1)
SELECT a.request_id, n_copied, bytes_copied, (SELECT max(finished_at) FROM transfer_log t WHERE t.request_id = a.request_id) AS last_finished_at
FROM a
