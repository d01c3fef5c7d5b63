-- Ids used by ratings but missing from viewers or films.
SELECT 'user' AS kind, user_id AS missing_id, count(*) AS rating_rows FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'film', item_id, count(*) FROM ratings
WHERE item_id NOT IN (SELECT item_id FROM films WHERE item_id IS NOT NULL) GROUP BY item_id
