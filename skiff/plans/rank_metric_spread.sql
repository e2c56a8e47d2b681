-- Validation steps logged with different values by several ranks.
WITH pr AS (SELECT run_id, key, step, rank, arg_max(value, (ts, value)) AS value FROM run_metrics
            WHERE key IN ('val_loss', 'val_acc') GROUP BY 1, 2, 3, 4)
SELECT run_id, key, step, CAST(count(*) AS INTEGER) AS n_ranks, min(value) AS min_value, max(value) AS max_value,
  max(value) - min(value) AS spread
FROM pr GROUP BY 1, 2, 3 HAVING count(*) >= 2
