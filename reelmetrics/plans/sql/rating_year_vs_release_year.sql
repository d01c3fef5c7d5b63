-- Rating rows and mean by release year and UTC rating year.
WITH film AS (
  SELECT item_id, coalesce(title, '') AS title,
         CASE WHEN regexp_full_match(right(coalesce(release_date, ''), 4), '[0-9]{4}')
              THEN right(release_date, 4) ELSE 'unknown' END AS release_year,
         flags
  FROM (SELECT DISTINCT item_id, title, release_date, flags FROM films)
),
SELECT f.release_year, strftime(CAST(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER) AS DATE), '%Y') AS rating_year,
       count(*) AS rating_count, CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN film f USING (item_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY 1, 2
