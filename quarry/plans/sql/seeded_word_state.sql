-- Running seeded total at every word occurrence, in (file_time, line_id, position) order.
WITH occ AS (
  SELECT line_id, file_time, generate_subscripts(w, 1) AS position, unnest(w) AS word
  FROM (SELECT line_id, timezone('UTC', file_time) AS file_time,
               regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM text_lines)
)
SELECT o.line_id, CAST(o.position AS INTEGER) AS position, o.word,
       coalesce(CAST(s.total AS BIGINT), 0)
         + row_number() OVER (PARTITION BY o.word ORDER BY o.file_time, o.line_id, o.position) AS total
FROM occ o LEFT JOIN word_seeds s ON o.word = s.word
