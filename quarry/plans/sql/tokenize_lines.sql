-- One row per word (maximal run of ASCII letters, digits, underscore) with its position.
WITH occ AS (
  SELECT line_id, file_time, generate_subscripts(w, 1) AS position, unnest(w) AS word
  FROM (SELECT line_id, timezone('UTC', file_time) AS file_time,
               regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM text_lines)
)
SELECT line_id, CAST(position AS INTEGER) AS position, word FROM occ
