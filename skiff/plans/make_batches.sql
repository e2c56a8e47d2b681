-- Each worker's epoch 0 slots in batches of 32.
WITH s AS (
  SELECT * FROM (
    SELECT file_id, path, size, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
           p[1] AS split, p[2] AS class_name, p[3] AS file_name
    FROM image_files WHERE starts_with(path, 's3a://vision-stage-22/tenclass/'))
  WHERE len(p) = 3 AND split IN ('train', 'val') AND class_name <> '' AND file_name <> ''
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')
), o AS (
  SELECT split, file_id, CAST(CASE WHEN split = 'train' THEN row_number() OVER (PARTITION BY split ORDER BY CAST(('0x' || substr(md5('42:' || CAST(0 AS VARCHAR) || ':' || CAST(file_id AS VARCHAR) || ':shuffle'), 1, 8)) AS BIGINT), file_id)
                              ELSE row_number() OVER (PARTITION BY split ORDER BY path) END - 1 AS BIGINT) AS pos FROM s
),
n AS (SELECT split, count(*) AS n FROM o GROUP BY 1),
sl AS (
  SELECT o.split, o.pos AS slot, o.file_id FROM o
  UNION ALL
  SELECT o.split, n.n + k AS slot, o.file_id FROM o JOIN n USING (split),
    range(0, CAST(ceil(n.n / 4.0) * 4 - n.n AS BIGINT)) r(k)
  WHERE o.split = 'train' AND k % n.n = o.pos
)
SELECT split, CAST(slot % 4 AS INTEGER) AS rank, (slot // 4) // 32 AS batch_id, CAST(count(*) AS INTEGER) AS n_samples,
  list(file_id ORDER BY slot) AS file_ids
FROM sl GROUP BY 1, 2, 3
