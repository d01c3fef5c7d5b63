-- Each rater's top k = 5 genres as one text line '(user,[genre, genre])'.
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
stats AS (
  SELECT r.user_id, g.genre, CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating
  FROM rated r JOIN film_genre g USING (item_id) GROUP BY r.user_id, g.genre
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank FROM stats
),
top AS (SELECT user_id, rank, genre FROM ranked WHERE rank <= 5)
SELECT '(' || CAST(user_id AS VARCHAR) || ',[' || string_agg(genre, ', ' ORDER BY rank) || '])' AS value
FROM top GROUP BY user_id
