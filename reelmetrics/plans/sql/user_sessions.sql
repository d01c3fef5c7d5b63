-- Per rater, sessions split at gaps of more than 1800 seconds (equal times share a session).
WITH points AS (SELECT user_id, ts, count(*) AS n FROM ratings WHERE ts IS NOT NULL GROUP BY user_id, ts),
marked AS (
  SELECT user_id, ts, n,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 THEN 1 ELSE 0 END AS brk
  FROM points
),
numbered AS (
  SELECT user_id, ts, n, sum(brk) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM marked
)
SELECT user_id, CAST(s AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       CAST(sum(n) AS BIGINT) AS rating_rows
FROM numbered GROUP BY user_id, s
