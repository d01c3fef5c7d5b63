-- Rating rows and mean per film and UTC month.
SELECT item_id, strftime(CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE), '%Y-%m') AS month, count(*) AS rating_count,
       CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
