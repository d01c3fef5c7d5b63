-- Sum, count and mean of ratings per rated film id.
SELECT item_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count,
       CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id
