-- First step at which each finished run has a validation accuracy of 0.70, against the experiment's baseline run.
WITH last AS (
  SELECT run_id, key, step, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, isnan(value), value DESC) AS rn
    FROM run_metrics WHERE rank = 0 AND key IN ('val_acc', 'epoch')
  ) WHERE rn = 1
), reached AS (
  SELECT run_id, min(step) AS step, arg_min(ts, step) AS ts FROM last WHERE key = 'val_acc' AND NOT isnan(value) AND value >= 0.70 GROUP BY run_id
), timed AS (
  SELECT r.*, a.step, CAST(e.value + 1 AS INTEGER) AS epochs, (epoch_us(a.ts) - epoch_us(r.start_time)) / 1e6 AS seconds
  FROM runs r LEFT JOIN reached a USING (run_id) LEFT JOIN last e ON e.run_id = a.run_id AND e.step = a.step AND e.key = 'epoch'
  WHERE status = 'FINISHED'
), base AS (
  SELECT experiment_id, seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time, run_id) AS rn FROM timed WHERE run_name = 'baseline_bs32_w4'
  ) WHERE rn = 1
)
SELECT experiment_id, run_id, run_name, t.step AS reached_step, epochs, t.seconds, b.seconds / nullif(t.seconds, 0) AS speedup
FROM timed t LEFT JOIN base b USING (experiment_id)
