-- Every ratings row with its per-rater position and split (start 1, stop 10, at most 100000 test rows).
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS user_pos FROM ratings
),
candidates AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS cand_pos FROM numbered WHERE user_pos BETWEEN 1 AND 10
)
SELECT n.user_id, n.item_id, n.rating, n.ts, n.seq, n.user_pos,
       CASE WHEN c.cand_pos <= 100000 THEN 'test' ELSE 'base' END AS split
FROM numbered n LEFT JOIN candidates c USING (seq)
