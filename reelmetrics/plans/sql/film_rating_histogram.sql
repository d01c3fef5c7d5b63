-- Per film: rows per star value 1-5 and rows with any other value.
SELECT item_id,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5,
       count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS other
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id
