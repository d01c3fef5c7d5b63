-- The 5 best films per legacy year label; films with a date of 2 to 9 characters have none.
WITH stats AS (SELECT item_id, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
cat AS (SELECT DISTINCT item_id, coalesce(title, '') AS title, coalesce(release_date, '') AS d FROM films),
labelled AS (
  SELECT CASE WHEN length(d) <= 1 THEN 'unknown' ELSE substring(d, 7, 4) END AS year_label, item_id, title, avg_rating
  FROM cat JOIN stats USING (item_id) WHERE length(d) NOT BETWEEN 2 AND 9
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year_label ORDER BY avg_rating DESC, title, item_id) AS rank FROM labelled)
SELECT year_label, CAST(rank AS INTEGER) AS rank, item_id, title, avg_rating FROM ranked WHERE rank <= 5
