-- Rows failing each ratings check.
WITH numbered AS (
  SELECT r.*,
         row_number() OVER (PARTITION BY user_id, item_id, rating, ts ORDER BY seq) AS content_pos,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq) AS pair_pos
  FROM ratings r
)
SELECT * FROM (VALUES
  ('null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)),
  ('rating_out_of_range', (SELECT count(*) FROM ratings WHERE rating NOT BETWEEN 1 AND 5)),
  ('null_ts', (SELECT count(*) FROM ratings WHERE ts IS NULL)),
  ('unknown_user', (SELECT count(*) FROM ratings WHERE user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL))),
  ('unknown_film', (SELECT count(*) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM films WHERE item_id IS NOT NULL))),
  ('repeated_content', (SELECT count(*) FROM numbered WHERE content_pos > 1)),
  ('repeated_pair', (SELECT count(*) FROM numbered WHERE pair_pos > 1))
) AS t("check", failing_rows)
