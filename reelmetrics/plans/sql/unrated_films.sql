-- Catalogue films that no ratings row uses.
SELECT DISTINCT item_id, coalesce(title, '') AS title FROM films
WHERE item_id NOT IN (SELECT item_id FROM ratings WHERE item_id IS NOT NULL)
