-- Channel-1 keys in 10 s event-time windows sliding by 5 s, every line counted.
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
, spread AS (
  SELECT key, (epoch_us(event_time) // 5000000 - i) * 5000000 AS s FROM d, range(2) AS r(i)
  WHERE channel = 1
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       key AS word, count(*) AS count
FROM spread GROUP BY ALL
