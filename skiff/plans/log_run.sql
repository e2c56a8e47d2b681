-- Metric rows kept by a run store: rank 0, train_loss every 100 steps, validation keys always.
WITH r0 AS (
  SELECT run_id, key, step, arg_max(value, (ts, value)) AS value FROM run_metrics WHERE rank = 0 GROUP BY 1, 2, 3
)
SELECT r.experiment_id, r0.run_id, r0.key, r0.step, r0.value FROM r0 JOIN runs r USING (run_id)
WHERE (r0.key = 'train_loss' AND r0.step % 100 = 0) OR r0.key IN ('val_loss', 'val_acc', 'epoch')
