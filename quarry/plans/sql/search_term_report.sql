-- Searches and users per term of the first q= part of a url's query.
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
), queries AS (
  SELECT seq, user_id, string_split(url, '#')[1] AS u FROM v
), searches AS (
  SELECT seq, user_id,
         list_filter(string_split(substr(u, instr(u, '?') + 1), '&'), lambda x: starts_with(x, 'q='))[1] AS q
  FROM queries WHERE instr(u, '?') > 0
), terms AS (
  SELECT DISTINCT seq, user_id, unnest(string_split(substr(q, 3), '+')) AS term FROM searches WHERE q IS NOT NULL
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users FROM terms WHERE term <> '' GROUP BY term
