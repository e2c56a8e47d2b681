-- Samples and bytes per split and class, zero where a class is absent from a split.
WITH s AS (
  SELECT * FROM (
    SELECT file_id, path, size, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
           p[1] AS split, p[2] AS class_name, p[3] AS file_name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND file_name <> ''
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
),
g AS (SELECT sp.split, c.class_name FROM (SELECT DISTINCT class_name FROM s) c, (VALUES ('train'), ('val')) sp(split))
SELECT g.split, g.class_name, CAST(count(s.file_id) AS BIGINT) AS n_files, CAST(coalesce(sum(s.size), 0) AS BIGINT) AS n_bytes
FROM g LEFT JOIN s ON s.split = g.split AND s.class_name = g.class_name GROUP BY 1, 2
