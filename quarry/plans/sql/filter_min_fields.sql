-- Timed lines with at least three JVM-style tokens (a leading separator adds an empty one).
WITH t AS (SELECT line_id, channel, line, regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM timed_lines)
SELECT line_id, channel, line FROM t
WHERE CASE WHEN line = '' THEN 1
           ELSE len(w) + CASE WHEN regexp_matches(line, '^[^A-Za-z0-9_]') AND len(w) > 0 THEN 1 ELSE 0 END
      END >= 3
