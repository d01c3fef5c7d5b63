-- Catalogue rows with problems, one row per (film, issue).
WITH f AS (SELECT DISTINCT * FROM films),
issues AS (
  SELECT item_id, 'missing_title' AS issue FROM f WHERE title IS NULL OR trim(title, ' ') = ''
  UNION ALL SELECT item_id, 'padded_title' FROM f WHERE starts_with(title, ' ') OR ends_with(title, ' ')
  UNION ALL SELECT item_id, 'missing_release_date' FROM f WHERE release_date IS NULL OR release_date = ''
  UNION ALL SELECT item_id, 'bad_release_date' FROM f
    WHERE release_date <> '' AND NOT regexp_full_match(release_date,
      '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
  UNION ALL SELECT item_id, 'flag_count' FROM f WHERE flags IS NULL OR len(flags) <> 19
  UNION ALL SELECT item_id, 'bad_flag' FROM f
    WHERE len(list_filter(flags, lambda x: x IS NULL OR x NOT IN ('0', '1'))) > 0
  UNION ALL SELECT item_id, 'no_genre' FROM f WHERE flags IS NULL OR NOT list_contains(flags, '1')
  UNION ALL SELECT item_id, 'conflicting_rows' FROM f GROUP BY item_id HAVING count(*) > 1
)
SELECT DISTINCT item_id, issue FROM issues
