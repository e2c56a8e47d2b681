-- Validation samples whose bytes repeat a training sample.
WITH s AS (
  SELECT * FROM (
    SELECT file_id, path, size, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
           p[1] AS split, p[2] AS class_name, p[3] AS file_name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND file_name <> ''
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
),
t AS (SELECT content, min(file_id) AS train_file_id, arg_min(class_name, file_id) AS tc, count(*) AS n
      FROM s WHERE split = 'train' AND size > 0 GROUP BY content)
SELECT v.file_id AS val_file_id, t.train_file_id, CAST(t.n AS BIGINT) AS n_matches, t.tc = v.class_name AS same_class
FROM s v JOIN t ON t.content = v.content WHERE v.split = 'val' AND v.size > 0
