-- One row per film: title ('' for null), release-year label, genre names in genre_id order.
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
)
SELECT f.item_id, f.title, f.release_year,
       coalesce((SELECT list(g.genre ORDER BY g.genre_id) FROM film_genre g WHERE g.item_id = f.item_id),
                CAST([] AS VARCHAR[])) AS genres
FROM film f
