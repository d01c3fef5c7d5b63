-- Viewer rows with problems, one row per (viewer, issue).
WITH v AS (SELECT DISTINCT * FROM viewers),
issues AS (
  SELECT user_id, 'missing_age' AS issue FROM v WHERE age IS NULL
  UNION ALL SELECT user_id, 'age_out_of_range' FROM v WHERE age < 1 OR age > 120
  UNION ALL SELECT user_id, 'bad_gender' FROM v WHERE gender IS NULL OR gender NOT IN ('M', 'F')
  UNION ALL SELECT user_id, 'unknown_occupation' FROM v
    WHERE occupation IS NULL OR occupation NOT IN (SELECT occupation FROM occupations WHERE occupation IS NOT NULL)
  UNION ALL SELECT user_id, 'missing_zip' FROM v WHERE zip_code IS NULL OR zip_code = ''
  UNION ALL SELECT user_id, 'conflicting_rows' FROM v GROUP BY user_id HAVING count(*) > 1
)
SELECT DISTINCT user_id, issue FROM issues
