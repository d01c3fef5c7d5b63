-- Rating rows and mean over every subset of (age band, gender, occupation).
WITH viewer AS (
  SELECT user_id,
         CASE WHEN age IS NULL THEN NULL
              WHEN age BETWEEN 1 AND 80
              THEN concat(CAST(ceil(age / 10.0) * 10 - 10 AS BIGINT), '-', CAST(ceil(age / 10.0) * 10 AS BIGINT))
              ELSE '80-90' END AS age_band,
         coalesce(gender, '') AS gender, coalesce(occupation, '') AS occupation
  FROM (SELECT DISTINCT user_id, age, gender, occupation, zip_code FROM viewers)
)
SELECT CAST(grouping(v.age_band, v.gender, v.occupation) AS INTEGER) AS grouping_id,
       v.age_band, v.gender, v.occupation, count(*) AS rating_count,
       CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN viewer v USING (user_id)
WHERE r.rating IS NOT NULL
GROUP BY CUBE (v.age_band, v.gender, v.occupation)
