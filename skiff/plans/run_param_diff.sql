-- Parameters whose latest values differ between the runs of an experiment.
WITH lp AS (
  SELECT run_id, key, trim(arg_min(value, (-epoch_us(logged_at), value))) AS value FROM run_params GROUP BY 1, 2
)
SELECT r.experiment_id, lp.key, CAST(count(DISTINCT lp.run_id) AS BIGINT) AS n_runs,
  CAST(count(DISTINCT lower(lp.value)) AS BIGINT) AS n_values, list_sort(list(DISTINCT lower(lp.value))) AS "values"
FROM lp JOIN runs r USING (run_id) GROUP BY 1, 2 HAVING count(DISTINCT lower(lp.value)) > 1
