-- Per rater: rating rows, mean, distinct films, first and last time.
SELECT user_id, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating,
       count(DISTINCT item_id) AS distinct_films, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
