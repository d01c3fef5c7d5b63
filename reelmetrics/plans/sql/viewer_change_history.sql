-- Versions of each viewer's delivered attributes with validity intervals.
WITH dedup AS (
  SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
  FROM viewer_lines GROUP BY file_name, line_no
),
split AS (SELECT *, string_split(regexp_replace(line, '\r\z', ''), '|') AS f FROM dedup),
valid AS (
  SELECT file_name, line_no, received_at, TRY_CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS INTEGER) AS age,
         f[3] AS gender, f[4] AS occupation, f[5] AS zip_code
  FROM split
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) >= 1
    AND regexp_full_match(f[2], '[0-9]{1,3}')
),
ordered AS (
  SELECT *, lag(struct_pack(age, gender, occupation, zip_code))
              OVER (PARTITION BY user_id ORDER BY received_at, file_name, line_no) AS prev
  FROM valid
),
marked AS (
  SELECT *, CASE WHEN prev IS NULL OR prev <> struct_pack(age, gender, occupation, zip_code) THEN 1 ELSE 0 END AS brk
  FROM ordered
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY received_at, file_name, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
),
versions AS (
  SELECT user_id, version, arg_min(age, received_at) AS age, arg_min(gender, received_at) AS gender,
         arg_min(occupation, received_at) AS occupation, arg_min(zip_code, received_at) AS zip_code,
         min(received_at) AS valid_from
  FROM numbered GROUP BY user_id, version
)
SELECT user_id, CAST(version AS INTEGER) AS version, age, gender, occupation, zip_code, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) IS NULL AS is_current
FROM versions
