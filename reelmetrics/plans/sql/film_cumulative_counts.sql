-- Per film and UTC day: that day's rows and the running total.
WITH daily AS (
  SELECT item_id, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day, count(*) AS daily_count
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT item_id, day, daily_count,
       CAST(sum(daily_count) OVER (PARTITION BY item_id ORDER BY day) AS BIGINT) AS cumulative_count
FROM daily
