-- The board at every tick with a view in the last 30 s.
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
), seen AS (
  SELECT v.*, (t // 2000000 + 1 + i) * 2000000 AS e FROM v, range(15) AS r(i)
), urls AS (
  SELECT e, url, count(*) AS n FROM seen WHERE t >= e - 10000000 GROUP BY ALL
), pages AS (
  SELECT e, sum(n) AS views, first(url ORDER BY n DESC, url) AS top_url FROM urls GROUP BY e
), users AS (
  SELECT e, count(DISTINCT user_id) AS active_users,
         count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM known_users)) AS known_users
  FROM seen WHERE t >= e - 15000000 GROUP BY e
), zips AS (
  SELECT e, zip_code, count(*) FILTER (WHERE status <> 200) * 20 >= count(*) AS failing FROM seen GROUP BY ALL
)
SELECT make_timestamp(e) AS tick, CAST(coalesce(views, 0) AS BIGINT) AS views, top_url,
       coalesce(active_users, 0) AS active_users, coalesce(known_users, 0) AS known_users,
       count(*) FILTER (WHERE failing) AS error_zips
FROM zips LEFT JOIN pages USING (e) LEFT JOIN users USING (e) GROUP BY ALL
