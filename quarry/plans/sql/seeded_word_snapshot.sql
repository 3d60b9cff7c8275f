-- Seed plus occurrences for every seen or seeded word.
WITH occ AS (
  SELECT line_id, file_time, generate_subscripts(w, 1) AS position, unnest(w) AS word
  FROM (SELECT line_id, timezone('UTC', file_time) AS file_time,
               regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM text_lines)
)
, counts AS (SELECT word, count(*) AS n FROM occ GROUP BY word)
SELECT coalesce(c.word, s.word) AS word, coalesce(CAST(s.total AS BIGINT), 0) + coalesce(c.n, 0) AS total
FROM counts c FULL OUTER JOIN word_seeds s ON c.word = s.word
