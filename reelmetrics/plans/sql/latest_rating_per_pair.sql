-- Each (viewer, film) pair's latest valid rating (null time oldest; ties to the latest seq).
SELECT user_id, item_id, rating, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
  FROM ratings WHERE rating BETWEEN 1 AND 5
) WHERE rn = 1
