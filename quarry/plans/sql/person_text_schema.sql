-- Lines with at least two comma-separated fields, both trimmed.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM person_lines)
SELECT line_id, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS name,
       regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS age
FROM p WHERE len(f) >= 2
