-- Steps and images per second of finished runs.
WITH lp AS (
  SELECT run_id, key, trim(arg_min(value, (-epoch_us(logged_at), value))) AS value FROM run_params GROUP BY 1, 2
), fr AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s FROM runs
       WHERE status = 'FINISHED' AND end_time IS NOT NULL),
st AS (SELECT run_id, max(step) + 1 AS steps FROM run_metrics WHERE rank = 0 GROUP BY 1),
bs AS (SELECT run_id, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS bs FROM lp WHERE key = 'batch_size'),
ws AS (SELECT run_id, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS ws FROM lp WHERE key = 'world_size')
SELECT fr.run_id, fr.run_name, fr.duration_s, st.steps, st.steps / fr.duration_s AS steps_per_s,
  st.steps * bs.bs * coalesce(ws.ws, 1) / fr.duration_s AS images_per_s
FROM fr LEFT JOIN st USING (run_id) LEFT JOIN bs USING (run_id) LEFT JOIN ws USING (run_id)
