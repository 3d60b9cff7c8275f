-- Views, error views and distinct users per url per UTC hour.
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
SELECT date_trunc('hour', arrived_at) AS hour_start, url, count(*) AS views,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS errors,
       count(DISTINCT user_id) AS users
FROM v GROUP BY ALL
