-- Valid delivered catalogue lines with their flags and genre names.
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
)
SELECT v.file_name, v.line_no, v.item_id, v.title, v.release_date, v.video_release_date, v.url, v.flags,
       coalesce((SELECT list(g.genre ORDER BY g.genre_id) FROM genres g
                 WHERE g.genre_id BETWEEN 0 AND 18 AND v.flags[g.genre_id + 1] = '1'), CAST([] AS VARCHAR[])) AS genres,
       v.received_at
FROM valid v
