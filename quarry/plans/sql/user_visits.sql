-- Visits: a user's views until more than 30 minutes pass without one.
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
), gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) > 1800000000, true) AS fresh FROM v
), numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps
)
SELECT user_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS views,
       count(*) FILTER (WHERE status <> 200) AS errors,
       first(url ORDER BY t, seq) AS entry_url, last(url ORDER BY t, seq) AS exit_url
FROM numbered GROUP BY user_id, visit
