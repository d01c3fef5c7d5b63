-- Distinct viewer rows with their age band.
SELECT user_id, age,
       CASE WHEN age IS NULL THEN NULL
            WHEN age BETWEEN 1 AND 80
            THEN concat(CAST(ceil(age / 10.0) * 10 - 10 AS BIGINT), '-', CAST(ceil(age / 10.0) * 10 AS BIGINT))
            ELSE '80-90' END AS age_band,
       coalesce(gender, '') AS gender, coalesce(occupation, '') AS occupation
FROM (SELECT DISTINCT user_id, age, gender, occupation, zip_code FROM viewers)
