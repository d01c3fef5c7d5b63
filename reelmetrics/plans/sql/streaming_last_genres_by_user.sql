-- Final k = 3 newest (delivered rating, genre) entries per rater.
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
film AS (
  SELECT item_id, coalesce(title, '') AS title,
         CASE WHEN regexp_full_match(right(coalesce(release_date, ''), 4), '[0-9]{4}')
              THEN right(release_date, 4) ELSE 'unknown' END AS release_year,
         flags
  FROM (SELECT DISTINCT item_id, title, release_date, flags FROM films)
),
film_genre AS (
  SELECT f.item_id, g.genre_id, g.genre
  FROM film f JOIN genres g ON g.genre_id BETWEEN 0 AND 18 AND f.flags[g.genre_id + 1] = '1'
),
entries AS (
  SELECT c.u AS user_id, g.genre, g.genre_id, c.i AS item_id, c.t AS ts, c.file_name, c.line_no
  FROM classified c JOIN film_genre g ON g.item_id = c.i WHERE c.reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id, genre_id, file_name, line_no) AS rank
  FROM entries
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, item_id, ts FROM ranked WHERE rank <= 3
