-- Every ranked entry of the thirteen reports as (report, group_key, rank, label).
SELECT 'top_films' AS report, CAST(NULL AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
      SELECT s.item_id, f.title, s.avg_rating,
             row_number() OVER (ORDER BY s.avg_rating DESC, f.title, s.item_id) AS rank
      FROM item_stats s JOIN film f USING (item_id)
    )
    SELECT CAST(rank AS INTEGER) AS rank, item_id, title, avg_rating FROM ranked WHERE rank <= 10
)
UNION ALL
SELECT 'top_films_by_genre' AS report, CAST(genre AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
      SELECT g.genre, s.item_id, f.title, s.avg_rating,
             row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, f.title, s.item_id) AS rank
      FROM item_stats s JOIN film f USING (item_id) JOIN film_genre g USING (item_id)
    )
    SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, avg_rating FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_genres_by_user' AS report, CAST(user_id AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, genre AS label
FROM (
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
    )
    SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, avg_rating FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_films_by_age' AS report, CAST(age_band AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT v.age_band, f.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film f USING (item_id)
      WHERE v.age_band IS NOT NULL
      GROUP BY v.age_band, f.title
    ),
    scored AS (SELECT *, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating FROM per_title),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY age_band ORDER BY avg_rating DESC, title) AS rank FROM scored
    )
    SELECT age_band, CAST(rank AS INTEGER) AS rank, title, avg_rating, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_films_by_gender' AS report, CAST(gender AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT v.gender, f.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film f USING (item_id)
      
      GROUP BY v.gender, f.title
    ),
    scored AS (SELECT *, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating FROM per_title),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, title) AS rank FROM scored
    )
    SELECT gender, CAST(rank AS INTEGER) AS rank, title, avg_rating, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'most_discussed_films_by_gender' AS report, CAST(gender AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT v.gender, f.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film f USING (item_id)
      
      GROUP BY v.gender, f.title
    ),
    scored AS (SELECT *, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating FROM per_title),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY gender ORDER BY rating_count DESC, title) AS rank FROM scored
    )
    SELECT gender, CAST(rank AS INTEGER) AS rank, title, avg_rating, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_films_by_occupation' AS report, CAST(occupation AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT v.occupation, f.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film f USING (item_id)
      
      GROUP BY v.occupation, f.title
    ),
    scored AS (SELECT *, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating FROM per_title),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC, title) AS rank FROM scored
    )
    SELECT occupation, CAST(rank AS INTEGER) AS rank, title, avg_rating, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'most_discussed_films_by_occupation' AS report, CAST(occupation AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT v.occupation, f.title, sum(r.rating) AS rating_sum, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film f USING (item_id)
      
      GROUP BY v.occupation, f.title
    ),
    scored AS (SELECT *, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating FROM per_title),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY rating_count DESC, title) AS rank FROM scored
    )
    SELECT occupation, CAST(rank AS INTEGER) AS rank, title, avg_rating, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_films_by_year_genre' AS report, CAST(year_genre AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
    per_title AS (
      SELECT concat(f.release_year, ' ', g.genre) AS year_genre, f.title,
             sum(s.rating_sum) AS rating_sum, sum(s.rating_count) AS rating_count
      FROM item_stats s JOIN film f USING (item_id) JOIN film_genre g USING (item_id)
      GROUP BY 1, 2
    ),
    ranked AS (
      SELECT year_genre, title, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating, rating_count,
             row_number() OVER (PARTITION BY year_genre
                                ORDER BY CAST(rating_sum AS DOUBLE) / rating_count DESC, title) AS rank
      FROM per_title
    )
    SELECT year_genre, CAST(rank AS INTEGER) AS rank, title, avg_rating, CAST(rating_count AS BIGINT) AS rating_count
    FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'most_discussed_genres_by_gender' AS report, CAST(gender AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, genre AS label
FROM (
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
      SELECT v.gender, g.genre, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film_genre g USING (item_id)
      GROUP BY v.gender, g.genre
    ),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY gender ORDER BY rating_count DESC, genre) AS rank FROM per_genre
    )
    SELECT gender, CAST(rank AS INTEGER) AS rank, genre, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'most_discussed_genres_by_occupation' AS report, CAST(occupation AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, genre AS label
FROM (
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
      SELECT v.occupation, g.genre, count(*) AS rating_count
      FROM rated r JOIN viewer v USING (user_id) JOIN film_genre g USING (item_id)
      GROUP BY v.occupation, g.genre
    ),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY rating_count DESC, genre) AS rank FROM per_genre
    )
    SELECT occupation, CAST(rank AS INTEGER) AS rank, genre, rating_count FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'top_films_by_year' AS report, CAST(release_year AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, title AS label
FROM (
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
      SELECT f.release_year, s.item_id, f.title, s.avg_rating,
             row_number() OVER (PARTITION BY f.release_year ORDER BY s.avg_rating DESC, f.title, s.item_id) AS rank
      FROM item_stats s JOIN film f USING (item_id)
    )
    SELECT release_year, CAST(rank AS INTEGER) AS rank, item_id, title, avg_rating FROM ranked WHERE rank <= 5
)
UNION ALL
SELECT 'last_genres_by_user' AS report, CAST(user_id AS VARCHAR) AS group_key, CAST(rank AS INTEGER) AS rank, genre AS label
FROM (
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
    entries AS (
      SELECT r.user_id, g.genre, g.genre_id, r.item_id, r.ts
      FROM ratings r JOIN film_genre g USING (item_id) WHERE r.ts IS NOT NULL
    ),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id, genre_id) AS rank FROM entries
    )
    SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, item_id, ts FROM ranked WHERE rank <= 3
)
