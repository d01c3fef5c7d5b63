-- Final state of the catalogue stream: each film's latest valid delivery replaces or adds it.
WITH dedup AS (
  SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
  FROM film_lines GROUP BY file_name, line_no
),
split AS (SELECT *, string_split(regexp_replace(line, '\r\z', ''), '|') AS f FROM dedup),
valid AS (
  SELECT file_name, line_no, received_at, TRY_CAST(f[1] AS BIGINT) AS item_id, f[2] AS title, f[3] AS release_date,
         f[4] AS video_release_date, f[5] AS url, f[6:24] AS flags
  FROM split
  WHERE len(f) = 24 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) >= 1
    AND len(list_filter(f[6:24], lambda x: x NOT IN ('0', '1'))) = 0
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT item_id, title, release_date, video_release_date, url, flags FROM (SELECT DISTINCT * FROM films)
WHERE item_id NOT IN (SELECT item_id FROM latest)
UNION ALL
SELECT item_id, title, release_date, video_release_date, url, flags FROM latest
