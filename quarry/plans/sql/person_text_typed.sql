-- 'name, age' lines with a numeric age, name kept as written.
WITH p AS (SELECT line_id, line, string_split(line, ',') AS f FROM person_lines),
typed AS (
  SELECT line_id, f[1] AS name, CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) AS age
  FROM p
  WHERE len(f) >= 2 AND regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '-?[0-9]+')
    AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL
)
SELECT line_id, name, age FROM typed
