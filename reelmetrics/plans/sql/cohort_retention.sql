-- Raters by month of first rating; active raters per later month.
WITH active AS (
  SELECT DISTINCT user_id,
         year(CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE)) * 12 + month(CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE)) - 1 AS m
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
),
cohort AS (SELECT user_id, min(m) AS c FROM active GROUP BY user_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM cohort GROUP BY c)
SELECT printf('%04d-%02d', CAST(a.c // 12 AS INTEGER), CAST(a.c % 12 + 1 AS INTEGER)) AS cohort_month,
       a.month_offset, a.active_users, s.cohort_size
FROM (SELECT k.c, CAST(x.m - k.c AS INTEGER) AS month_offset, count(*) AS active_users
      FROM active x JOIN cohort k USING (user_id) GROUP BY 1, 2) a
JOIN sizes s USING (c)
