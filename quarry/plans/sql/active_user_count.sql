-- Distinct users in windows [e - 15 s, e), e a multiple of 2 s.
WITH parts AS (
  SELECT seq, timezone('UTC', arrived_at) AS arrived_at, string_split(line, chr(9)) AS p
  FROM view_log
), v AS (
  SELECT seq, arrived_at, p[1] AS url,
         TRY_CAST(p[2] AS INTEGER) AS status,
         TRY_CAST(p[3] AS INTEGER) AS zip_code,
         TRY_CAST(p[4] AS INTEGER) AS user_id,
         epoch_us(arrived_at) AS t
  FROM parts
  WHERE len(p) >= 4
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
)
, spread AS (
  SELECT user_id, (t // 2000000 + 1 + i) * 2000000 AS e, t FROM v, range(9) AS r(i)
)
SELECT make_timestamp(e - 15000000) AS window_start, make_timestamp(e) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM spread WHERE e <= t + 15000000 GROUP BY ALL
