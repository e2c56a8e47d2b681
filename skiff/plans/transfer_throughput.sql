-- Files and bytes copied per request, elapsed seconds and bytes per second.
WITH p AS (
  SELECT request_id, dest, rel_path, arg_max_null(bytes, attempt) AS bytes FROM (
    SELECT request_id, dest, rel_path, attempt, max(bytes) AS bytes FROM transfer_log WHERE action = 'copied' GROUP BY ALL)
  GROUP BY ALL
),
a AS (SELECT request_id, CAST(count(*) AS BIGINT) AS n_copied, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_copied FROM p GROUP BY 1),
s AS (SELECT request_id, min(finished_at) AS first_at, max(finished_at) AS last_at FROM transfer_log GROUP BY 1)
SELECT a.request_id, n_copied, bytes_copied, first_at, last_at,
  (epoch_us(last_at) - epoch_us(first_at)) / 1e6 AS seconds,
  CASE WHEN last_at > first_at THEN bytes_copied / ((epoch_us(last_at) - epoch_us(first_at)) / 1e6) END AS bytes_per_s
FROM a JOIN s USING (request_id)
