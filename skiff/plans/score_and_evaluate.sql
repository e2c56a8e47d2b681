-- Validation loss and accuracy of every stored linear layer.
WITH s AS (
  SELECT file_id, split, class_name FROM (
    SELECT file_id, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p, p[1] AS split, p[2] AS class_name, p[3] AS name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND name <> ''
    AND lower(regexp_extract(name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
),
voc AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label
        FROM (SELECT DISTINCT class_name FROM s WHERE split = 'train')),
lab AS (SELECT s.file_id, s.split, voc.label FROM s JOIN voc USING (class_name)), lt AS (SELECT file_id, backbone, max(computed_at) AS t FROM image_features GROUP BY 1, 2),
feat AS (
  SELECT f.file_id, f.backbone, min(f.features) AS features FROM image_features f
  JOIN lt ON f.file_id = lt.file_id AND f.backbone = lt.backbone AND f.computed_at = lt.t
  GROUP BY 1, 2 HAVING count(DISTINCT f.features) = 1 AND count(f.features) = count(*)
),
hw AS (SELECT DISTINCT run_id, backbone, class_index, weights, bias FROM head_weights),
lg AS (
  SELECT h.run_id, f.file_id,
    list(h.bias + list_sum(list_transform(list_zip(h.weights, CAST(f.features AS DOUBLE[])), lambda p: p[1] * p[2])) ORDER BY h.class_index) AS logits
  FROM feat f JOIN hw h ON h.backbone = f.backbone GROUP BY 1, 2
),
j AS (SELECT lg.run_id, lg.file_id, lab.label, lg.logits AS zd FROM lg JOIN lab USING (file_id) WHERE lab.split = 'val'),
e AS (SELECT *, list_max(zd) AS m, list_bool_or(list_transform(zd, lambda x: isnan(x))) AS nan FROM j),
sc AS (SELECT *, CASE WHEN NOT nan THEN m + ln(list_sum(list_transform(zd, lambda x: exp(x - m)))) - zd[label + 1] END AS loss,
              CASE WHEN NOT nan THEN list_position(zd, m) - 1 END AS predicted FROM e)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_samples, avg(loss) AS val_loss,
  avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS val_acc
FROM sc GROUP BY 1
