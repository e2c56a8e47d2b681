-- Lowest validation loss per run with its step, accuracy and epoch.
WITH r0 AS (
  SELECT run_id, key, step, arg_max(value, (ts, value)) AS value FROM run_metrics WHERE rank = 0 GROUP BY 1, 2, 3
),
b AS (SELECT run_id, arg_min(step, (value, step)) AS best_step, min(value) AS best_val_loss
      FROM r0 WHERE key = 'val_loss' AND (isfinite(value) OR isinf(value)) GROUP BY 1)
SELECT b.run_id, b.best_step, b.best_val_loss,
  (SELECT max(value) FROM r0 WHERE r0.run_id = b.run_id AND r0.step = b.best_step AND key = 'val_acc') AS val_acc,
  CAST((SELECT max(value) FROM r0 WHERE r0.run_id = b.run_id AND r0.step = b.best_step AND key = 'epoch') AS INTEGER) AS epoch
FROM b
