-- Finished runs with last validation metrics, duration, speed-up over the baseline and efficiency.
WITH lp AS (
  SELECT run_id, key, trim(arg_min(value, (-epoch_us(logged_at), value))) AS value FROM run_params GROUP BY 1, 2
), r0 AS (
  SELECT run_id, key, step, arg_max(value, (ts, value)) AS value FROM run_metrics WHERE rank = 0 GROUP BY 1, 2, 3
), fr AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s FROM runs
       WHERE status = 'FINISHED' AND end_time IS NOT NULL),
lv AS (SELECT run_id, arg_max(value, step) FILTER (WHERE key = 'val_loss') AS val_loss,
              arg_max(value, step) FILTER (WHERE key = 'val_acc') AS val_acc FROM r0 GROUP BY 1),
ws AS (SELECT run_id, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS ws FROM lp WHERE key = 'world_size'),
b AS (SELECT experiment_id, arg_min(duration_s, (start_time, run_id)) AS base_s FROM fr
      WHERE run_name = 'baseline_bs32_w4' GROUP BY 1)
SELECT fr.experiment_id, fr.run_id, fr.run_name, fr.duration_s, lv.val_loss, lv.val_acc,
  CAST(coalesce(ws.ws, 1) AS INTEGER) AS world_size, b.base_s / fr.duration_s AS speedup,
  b.base_s / fr.duration_s / coalesce(ws.ws, 1) AS efficiency
FROM fr LEFT JOIN lv USING (run_id) LEFT JOIN ws USING (run_id) LEFT JOIN b USING (experiment_id)
