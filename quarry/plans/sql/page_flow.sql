-- Moves from each page to the next one within half an hour; next_url is null where users leave.
WITH f AS (SELECT seq, arrived_at, string_split(line, chr(9)) AS p FROM view_log),
views AS (
  SELECT seq, arrived_at, p[1] AS url, CAST(p[4] AS INTEGER) AS user_id FROM f
  WHERE len(p) >= 4 AND list_bool_and(list_transform(p[2:4], lambda x: regexp_full_match(x, '-?[0-9]+')
    AND TRY_CAST(x AS INTEGER) IS NOT NULL))
),
steps AS (
  SELECT url, CASE WHEN lead(arrived_at) OVER w <= arrived_at + INTERVAL 30 MINUTE THEN lead(url) OVER w END AS next_url
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, seq)
)
SELECT url, next_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM steps GROUP BY url, next_url
