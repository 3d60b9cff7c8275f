-- Error share per zip code in windows [e - 30 s, e), e a multiple of 2 s; flagged at 5 %.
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
  SELECT zip_code, status, (t // 2000000 + 1 + i) * 2000000 AS e, t FROM v, range(16) AS r(i)
), counted AS (
  SELECT e, zip_code, count(*) AS views, CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS errors
  FROM spread WHERE e <= t + 30000000 GROUP BY ALL
)
SELECT make_timestamp(e - 30000000) AS window_start, make_timestamp(e) AS window_end, zip_code,
       views, errors, CAST(errors AS DOUBLE) / views AS error_ratio, errors * 20 >= views AS flagged
FROM counted
