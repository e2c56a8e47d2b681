-- Samples labelled from the training vocabulary.
WITH s AS (
  SELECT * FROM (
    SELECT file_id, path, size, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
           p[1] AS split, p[2] AS class_name, p[3] AS file_name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND file_name <> ''
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
), voc AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label
        FROM (SELECT DISTINCT class_name FROM s WHERE split = 'train')) SELECT s.file_id, s.split, s.class_name, voc.label FROM s LEFT JOIN voc USING (class_name)
