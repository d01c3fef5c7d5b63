-- Valid delivered viewer lines.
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
)
SELECT file_name, line_no, user_id, age, gender, occupation, zip_code, received_at FROM valid
