-- Films carrying each pair of genres (genre_a has the smaller genre id).
WITH film AS (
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
fg AS (SELECT DISTINCT item_id, genre_id, genre FROM film_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS film_count
FROM fg a JOIN fg b ON a.item_id = b.item_id AND a.genre_id < b.genre_id
GROUP BY 1, 2
