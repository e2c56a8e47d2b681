-- True versus predicted class counts per run and epoch.
WITH s AS (
  SELECT file_id, split, class_name FROM (
    SELECT file_id, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p, p[1] AS split, p[2] AS class_name, p[3] AS name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND name <> ''
    AND lower(regexp_extract(name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
),
voc AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label
        FROM (SELECT DISTINCT class_name FROM s WHERE split = 'train')),
lab AS (SELECT s.file_id, s.split, voc.label FROM s JOIN voc USING (class_name)), fr AS (SELECT run_id, epoch, file_id, arg_min(logits, (rank, logits)) AS logits FROM model_outputs GROUP BY 1, 2, 3), sc AS (
  SELECT *, CASE WHEN NOT nan THEN m + ln(list_sum(list_transform(zd, lambda x: exp(x - m)))) - zd[label + 1] END AS loss,
         CASE WHEN NOT nan THEN CAST(list_position(zd, m) - 1 AS INTEGER) END AS predicted
  FROM (SELECT *, list_max(zd) AS m, list_bool_or(list_transform(zd, lambda x: isnan(x))) AS nan FROM (
        SELECT fr.*, lab.label, CAST(fr.logits AS DOUBLE[]) AS zd FROM fr JOIN lab USING (file_id)))
)
SELECT run_id, epoch, label, predicted, CAST(count(*) AS BIGINT) AS n FROM sc GROUP BY 1, 2, 3, 4
