-- Index of the largest logit of every distinct output row; null when a logit is NaN.
WITH d AS (SELECT DISTINCT run_id, file_id, epoch, rank, CAST(logits AS DOUBLE[]) AS zd FROM model_outputs)
SELECT run_id, file_id, epoch, rank,
  CASE WHEN NOT list_bool_or(list_transform(zd, lambda x: isnan(x))) THEN CAST(list_position(zd, list_max(zd)) - 1 AS INTEGER) END AS predicted
FROM d
