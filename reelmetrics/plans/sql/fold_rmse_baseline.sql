-- Five-fold (line-order) RMSE and MAE of the damped bias baseline, predictions clipped to [1, 5].
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n FROM ratings
),
folded AS (
  SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, CAST((pos - 1) * 5 // n + 1 AS INTEGER) AS fold
  FROM numbered WHERE rating BETWEEN 1 AND 5
),
models AS (SELECT DISTINCT fold AS model FROM folded),
train AS (SELECT m.model, f.* FROM models m JOIN folded f ON f.fold <> m.model),
mu AS (SELECT model, avg(rating) AS mu FROM train GROUP BY model),
bi AS (SELECT t.model, item_id, sum(rating - mu) / (count(*) + 25) AS b_i FROM train t JOIN mu USING (model)
       GROUP BY t.model, item_id),
bu AS (SELECT t.model, user_id, sum(rating - mu - b_i) / (count(*) + 10) AS b_u
       FROM train t JOIN mu USING (model) JOIN bi USING (model, item_id) GROUP BY t.model, user_id),
pred AS (
  SELECT f.fold, f.rating,
         least(greatest(mu.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0), 1.0), 5.0) AS prediction
  FROM folded f JOIN mu ON mu.model = f.fold
  LEFT JOIN bi ON bi.model = f.fold AND bi.item_id = f.item_id
  LEFT JOIN bu ON bu.model = f.fold AND bu.user_id = f.user_id
)
SELECT fold, count(*) AS test_rows, sqrt(avg((prediction - rating) ^ 2)) AS rmse, avg(abs(prediction - rating)) AS mae
FROM pred GROUP BY fold
