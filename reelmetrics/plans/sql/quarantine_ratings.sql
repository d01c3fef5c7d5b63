-- Ratings rows failing at least one check, with the failed checks in order.
WITH first_seq AS (
  SELECT user_id, item_id, rating, ts, min(seq) AS s FROM ratings GROUP BY ALL
),
tagged AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, r.seq,
         list_filter([
           CASE WHEN r.rating IS NULL THEN 'null_rating' END,
           CASE WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
           CASE WHEN r.ts IS NULL THEN 'null_ts' END,
           CASE WHEN r.user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) THEN 'unknown_user' END,
           CASE WHEN r.item_id NOT IN (SELECT item_id FROM films WHERE item_id IS NOT NULL) THEN 'unknown_film' END,
           CASE WHEN r.seq > f.s THEN 'repeated_content' END], lambda x: x IS NOT NULL) AS reasons
  FROM ratings r JOIN first_seq f
    ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.item_id IS NOT DISTINCT FROM f.item_id
   AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts
)
SELECT * FROM tagged WHERE len(reasons) > 0
