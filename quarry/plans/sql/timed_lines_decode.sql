-- Timed lines whose first token is epoch milliseconds, with key and optional value.
WITH t AS (
  SELECT line_id, channel, timezone('UTC', received_at) AS received_at, line,
         regexp_extract_all(line, '[A-Za-z0-9_]+') AS w
  FROM timed_lines
), d AS (
  SELECT line_id, channel, received_at, epoch_ms(CAST(w[1] AS BIGINT)) AS event_time,
         w[2] AS key, w[3] AS value, len(w) AS n
  FROM t
  WHERE regexp_matches(line, '^[A-Za-z0-9_]') AND len(w) >= 2
    AND regexp_full_match(w[1], '[0-9]+') AND TRY_CAST(w[1] AS BIGINT) IS NOT NULL
)
SELECT line_id, channel, received_at, event_time, key, value FROM d
