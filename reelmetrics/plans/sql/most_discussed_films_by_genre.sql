-- Per genre, the k = 5 films with the most rating rows (ties: title, then item_id).
WITH rated AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
item_stats AS (
  SELECT item_id, sum(rating) AS rating_sum, count(*) AS rating_count,
         CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
  FROM rated GROUP BY item_id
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
ranked AS (
  SELECT g.genre, s.item_id, f.title, s.rating_count,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.rating_count DESC, f.title, s.item_id) AS rank
  FROM item_stats s JOIN film f USING (item_id) JOIN film_genre g USING (item_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, rating_count FROM ranked WHERE rank <= 5
