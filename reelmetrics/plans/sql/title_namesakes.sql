-- Titles held by two or more film ids.
SELECT title, count(*) AS film_count, list(item_id ORDER BY item_id) AS item_ids
FROM (SELECT DISTINCT item_id, coalesce(title, '') AS title FROM films)
GROUP BY title HAVING count(*) >= 2
