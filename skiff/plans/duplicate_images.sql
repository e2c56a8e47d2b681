-- Groups of byte-identical files with at least two members.
WITH f AS (SELECT file_id, content, string_split(substr(path, length('s3a://vision-stage-22/tenclass/') + 1), '/') AS p,
                  starts_with(path, 's3a://vision-stage-22/tenclass/') AS under
           FROM image_files WHERE size > 0)
SELECT md5(content) AS md5, CAST(count(*) AS BIGINT) AS n_files,
  CAST(count(DISTINCT CASE WHEN under THEN p[1] END) AS BIGINT) AS n_splits,
  CAST(count(DISTINCT CASE WHEN under AND len(p) >= 3 THEN p[2] END) AS BIGINT) AS n_classes,
  list_sort(list(file_id)) AS file_ids
FROM f GROUP BY content HAVING count(*) >= 2
