-- One ledger row per normalised marker path, from its latest-written marker.
WITH m AS (SELECT *, (regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1) || regexp_replace(substr(marker_path, length(regexp_extract(marker_path, '^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})', 1)) + 1), '/{2,}', '/', 'g')) AS mp FROM sync_marks),
l AS (SELECT *, row_number() OVER (PARTITION BY mp ORDER BY written_at DESC, mark_id DESC) AS rn FROM m
      WHERE ends_with(mp, '.last-modified-time.txt'))
SELECT mp AS marker_path, checkpoint, (CASE WHEN regexp_full_match(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END) AS mtime_ms, written_at FROM l WHERE rn = 1
