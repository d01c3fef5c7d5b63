-- Per session (gaps of more than 1800 seconds), the means of its first and last half of valid ratings.
WITH timed AS (SELECT user_id, ts, seq, rating FROM ratings WHERE ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS brk
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session_no FROM marked),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts, seq) AS pos,
         count(*) OVER (PARTITION BY user_id, session_no) AS n
  FROM numbered WHERE rating BETWEEN 1 AND 5
),
halves AS (
  SELECT user_id, session_no, n, avg(rating) FILTER (WHERE pos <= n // 2) AS early_avg,
         avg(rating) FILTER (WHERE pos > n - n // 2) AS late_avg
  FROM placed WHERE n >= 2 GROUP BY user_id, session_no, n
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, CAST(n AS BIGINT) AS rated_rows, early_avg, late_avg,
       late_avg < early_avg AS later_lower
FROM halves
