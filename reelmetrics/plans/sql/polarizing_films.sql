-- The k = 10 films with the largest population standard deviation of ratings,
-- among films with at least m = 50 rating rows (ties: item_id).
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
moments AS (
  SELECT item_id, count(*) AS n, sum(CAST(rating AS HUGEINT)) AS s,
         sum(CAST(rating AS HUGEINT) * rating) AS q
  FROM rated GROUP BY item_id HAVING count(*) >= 50
),
ranked AS (
  SELECT m.item_id, f.title,
         sqrt(greatest(CAST(m.n * m.q - m.s * m.s AS DOUBLE) / CAST(m.n * m.n AS DOUBLE), 0.0)) AS rating_stddev,
         CAST(m.s AS DOUBLE) / m.n AS avg_rating, m.n AS rating_count
  FROM moments m JOIN film f USING (item_id)
),
numbered AS (SELECT *, row_number() OVER (ORDER BY rating_stddev DESC, item_id) AS rank FROM ranked)
SELECT CAST(rank AS INTEGER) AS rank, item_id, title, rating_stddev, avg_rating, rating_count
FROM numbered WHERE rank <= 10
