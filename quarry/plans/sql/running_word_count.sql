-- Final all-time word counts of the text stream.
WITH occ AS (
  SELECT line_id, file_time, generate_subscripts(w, 1) AS position, unnest(w) AS word
  FROM (SELECT line_id, timezone('UTC', file_time) AS file_time,
               regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM text_lines)
)
SELECT word, count(*) AS count FROM occ GROUP BY word
