-- Global mean, damped film biases (n + 25) and damped rater biases (n + 10) over ratings 1-5.
WITH v AS (SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating FROM ratings WHERE rating BETWEEN 1 AND 5),
mu AS (SELECT avg(rating) AS mu FROM v),
bi AS (SELECT item_id, sum(rating - mu) / (count(*) + 25) AS b_i FROM v, mu GROUP BY item_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + 10) AS b_u FROM v JOIN bi USING (item_id), mu GROUP BY user_id)
SELECT 'global' AS kind, CAST(NULL AS BIGINT) AS id, mu AS bias FROM mu
UNION ALL SELECT 'item', item_id, b_i FROM bi
UNION ALL SELECT 'user', user_id, b_u FROM bu
