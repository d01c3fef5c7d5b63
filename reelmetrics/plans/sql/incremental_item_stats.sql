-- Per film: sums, counts and means over ratings plus valid delivered lines.
WITH dedup AS (
  SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
  FROM rating_lines GROUP BY file_name, line_no
),
split AS (
  SELECT *, string_split(regexp_replace(line, '\r\z', ''), chr(9)) AS f,
         regexp_replace(line, '\r\z', '') AS txt
  FROM dedup
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) BETWEEN 1 AND 5 THEN CAST(f[3] AS INTEGER) END AS r,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') AND length(f[4]) <= 10 THEN CAST(f[4] AS BIGINT) END AS t
  FROM split
),
classified AS (
  SELECT *,
         CASE WHEN txt = '' THEN 'empty'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
                        AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')) THEN 'not_integer'
              WHEN NOT (coalesce(u >= 1, false) AND coalesce(i >= 1, false) AND coalesce(r BETWEEN 1 AND 5, false)
                        AND t IS NOT NULL) THEN 'out_of_range'
         END AS reason
  FROM typed
),
rows AS (
  SELECT item_id, rating FROM ratings WHERE rating IS NOT NULL
  UNION ALL SELECT i, r FROM classified WHERE reason IS NULL
)
SELECT item_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count,
       CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
FROM rows GROUP BY item_id
