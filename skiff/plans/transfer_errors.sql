-- Failures per request and error, and how many were recovered by a later copy.
WITH f AS (SELECT DISTINCT request_id, dest, rel_path, attempt, coalesce(error, '') AS error FROM transfer_log WHERE action = 'failed')
SELECT request_id, error, CAST(count(*) AS BIGINT) AS n_failed,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM transfer_log c WHERE c.action = 'copied' AND c.request_id = f.request_id
       AND c.dest IS NOT DISTINCT FROM f.dest AND c.rel_path = f.rel_path AND c.attempt > f.attempt)) AS BIGINT) AS n_recovered
FROM f GROUP BY 1, 2
