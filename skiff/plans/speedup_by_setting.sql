-- Mean duration and speed-up of finished runs per experiment and training setting.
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
      WHERE run_name = 'baseline_bs32_w4' GROUP BY 1),
cmp AS (SELECT fr.experiment_id, fr.run_id, fr.run_name, fr.duration_s, lv.val_loss, lv.val_acc,
  CAST(coalesce(ws.ws, 1) AS INTEGER) AS world_size, b.base_s / fr.duration_s AS speedup,
  b.base_s / fr.duration_s / coalesce(ws.ws, 1) AS efficiency
FROM fr LEFT JOIN lv USING (run_id) LEFT JOIN ws USING (run_id) LEFT JOIN b USING (experiment_id)),
lp2 AS (
  SELECT run_id, key, trim(arg_min(value, (-epoch_us(logged_at), value))) AS value FROM run_params GROUP BY 1, 2
),
p AS (SELECT run_id,
  max(value) FILTER (WHERE key = 'model') AS model, max(value) FILTER (WHERE key = 'epochs') AS epochs,
  max(value) FILTER (WHERE key = 'batch_size') AS batch_size, max(value) FILTER (WHERE key = 'num_workers') AS num_workers,
  max(value) FILTER (WHERE key = 'pin_memory') AS pin_memory, max(value) FILTER (WHERE key = 'precision') AS precision,
  max(value) FILTER (WHERE key = 'strategy') AS strategy, max(value) FILTER (WHERE key = 'world_size') AS world_size,
  max(value) FILTER (WHERE key = 'lr') AS lr
  FROM lp2 GROUP BY 1),
np AS (SELECT r.run_id, p.model, CASE WHEN regexp_full_match(p.epochs, '[0-9]+') THEN TRY_CAST(p.epochs AS INTEGER) END AS epochs, CASE WHEN regexp_full_match(p.batch_size, '[0-9]+') THEN TRY_CAST(p.batch_size AS INTEGER) END AS batch_size,
  CASE WHEN regexp_full_match(p.num_workers, '[0-9]+') THEN TRY_CAST(p.num_workers AS INTEGER) END AS num_workers,
  CASE lower(p.pin_memory) WHEN 'true' THEN true WHEN 'false' THEN false END AS pin_memory,
  CASE WHEN p.precision = '16-mixed' THEN '16' ELSE p.precision END AS precision, p.strategy,
  CASE WHEN regexp_full_match(p.world_size, '[0-9]+') THEN TRY_CAST(p.world_size AS INTEGER) END AS world_size, TRY_CAST(p.lr AS DOUBLE) AS lr
FROM runs r LEFT JOIN p USING (run_id))
SELECT cmp.experiment_id, np.strategy, np.precision, cmp.world_size, np.batch_size, np.num_workers,
  CAST(count(*) AS BIGINT) AS n_runs, avg(cmp.duration_s) AS mean_duration_s, avg(cmp.speedup) AS mean_speedup
FROM cmp LEFT JOIN np USING (run_id) GROUP BY 1, 2, 3, 4, 5, 6
