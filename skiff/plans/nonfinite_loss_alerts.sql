-- Runs whose training loss became NaN or infinite.
WITH b AS (SELECT run_id, step, rank, min(ts) AS ts FROM run_metrics
           WHERE key = 'train_loss' AND NOT isfinite(value) GROUP BY 1, 2, 3)
SELECT run_id, min(step) AS first_step,
  (SELECT min(ts) FROM b b2 WHERE b2.run_id = b.run_id AND b2.step = min(b.step)) AS first_ts,
  CAST(count(*) AS BIGINT) AS n_nonfinite
FROM b GROUP BY run_id
