-- Place of every sample per epoch: training by its hashed draw, validation by path.
WITH s AS (
  SELECT * FROM (
    SELECT file_id, path, size, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
           p[1] AS split, p[2] AS class_name, p[3] AS file_name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND file_name <> ''
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
),
e AS (SELECT * FROM s, (VALUES (0), (1), (2)) ep(epoch))
SELECT CAST(epoch AS INTEGER) AS epoch, file_id, split,
  CAST(CASE WHEN split = 'train' THEN row_number() OVER (PARTITION BY epoch, split ORDER BY CAST(('0x' || substr(md5('42:' || CAST(epoch AS VARCHAR) || ':' || CAST(file_id AS VARCHAR) || ':shuffle'), 1, 8)) AS BIGINT), file_id)
            ELSE row_number() OVER (PARTITION BY epoch, split ORDER BY path) END - 1 AS BIGINT) AS pos
FROM e
