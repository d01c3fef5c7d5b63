-- The latest valid ratings of raters with complete demographics and at least 20 of them, with new ids.
WITH latest AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL AND item_id IN (SELECT item_id FROM films)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, seq DESC) = 1
),
single AS (SELECT user_id FROM (SELECT DISTINCT * FROM viewers) GROUP BY user_id HAVING count(*) = 1),
complete AS (
  SELECT DISTINCT user_id FROM viewers
  WHERE user_id IN (FROM single) AND age IS NOT NULL AND gender <> '' AND occupation <> '' AND zip_code <> ''
),
kept AS (
  SELECT * FROM latest WHERE user_id IN (FROM complete)
    AND user_id IN (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 20)
)
SELECT dense_rank() OVER (ORDER BY user_id) AS user_id, dense_rank() OVER (ORDER BY item_id) AS item_id, rating, ts FROM kept
