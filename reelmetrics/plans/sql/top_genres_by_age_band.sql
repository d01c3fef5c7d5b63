-- Per age band of raters, the k = 5 genres with the highest mean rating (ties: genre).
WITH rated AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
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
viewer AS (
  SELECT user_id,
         CASE WHEN age IS NULL THEN NULL
              WHEN age BETWEEN 1 AND 80
              THEN concat(CAST(ceil(age / 10.0) * 10 - 10 AS BIGINT), '-', CAST(ceil(age / 10.0) * 10 AS BIGINT))
              ELSE '80-90' END AS age_band,
         coalesce(gender, '') AS gender, coalesce(occupation, '') AS occupation
  FROM (SELECT DISTINCT user_id, age, gender, occupation, zip_code FROM viewers)
),
per_genre AS (
  SELECT v.age_band, g.genre, CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating, count(*) AS rating_count
  FROM rated r JOIN viewer v USING (user_id) JOIN film_genre g USING (item_id)
  WHERE v.age_band IS NOT NULL
  GROUP BY v.age_band, g.genre
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY age_band ORDER BY avg_rating DESC, genre) AS rank FROM per_genre
)
SELECT age_band, CAST(rank AS INTEGER) AS rank, genre, avg_rating, rating_count FROM ranked WHERE rank <= 5
