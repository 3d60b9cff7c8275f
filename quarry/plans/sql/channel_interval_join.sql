-- Equal-key pairs with channel 1's time within 3 s after channel 2's, both ends included.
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
SELECT a.line_id AS line_id1, a.event_time AS timestamp1, a.key AS key1, a.value AS value1,
       b.line_id AS line_id2, b.event_time AS timestamp2, b.key AS key2, b.value AS value2
FROM d a JOIN d b ON a.key = b.key
WHERE a.channel = 1 AND b.channel = 2 AND a.n >= 3 AND b.n >= 3
  AND a.event_time >= b.event_time AND a.event_time <= b.event_time + INTERVAL 3 SECOND
