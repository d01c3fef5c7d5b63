-- Every ratings row with its fold: k = 5 consecutive blocks in seq order.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n FROM ratings
)
SELECT user_id, item_id, rating, ts, seq, CAST((pos - 1) * 5 // n + 1 AS INTEGER) AS fold FROM numbered
