-- Latest rank 0 point of every metric per run.
SELECT run_id, key, arg_max(step, (step, ts, value)) AS step, arg_max(value, (step, ts, value)) AS value
FROM run_metrics WHERE rank = 0 GROUP BY 1, 2
