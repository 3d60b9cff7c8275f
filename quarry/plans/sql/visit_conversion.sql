-- Visits, buying visits, orders and revenue by the page on which visits began.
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
), m AS (
  SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM order_messages
), j AS (
  SELECT topic, log_partition, log_offset, timezone('UTC', record_time) AS record_time,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM m
), f AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN doc->>'$.user_id' END AS user_id,
    CASE WHEN json_type(doc, '$.order_id') = 'VARCHAR' THEN doc->>'$.order_id' END AS order_id,
    CASE WHEN json_type(doc, '$.categroy_id') = 'VARCHAR' THEN doc->>'$.categroy_id' END AS c_txt,
    CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN doc->>'$.product_id' END AS product_id,
    CASE WHEN json_type(doc, '$.product_num') = 'VARCHAR' THEN doc->>'$.product_num' END AS n_txt,
    CASE WHEN json_type(doc, '$.amount') = 'VARCHAR' THEN doc->>'$.amount' END AS a_txt
  FROM j
), o AS (
  SELECT topic, log_partition, log_offset, record_time, user_id, order_id,
         TRY_CAST(c_txt AS INTEGER) AS category_id, product_id,
         TRY_CAST(n_txt AS INTEGER) AS product_num, CAST(a_txt AS DOUBLE) AS amount, a_txt
  FROM f
  WHERE regexp_full_match(c_txt, '-?[0-9]+') AND TRY_CAST(c_txt AS INTEGER) IS NOT NULL
    AND regexp_full_match(n_txt, '-?[0-9]+') AND TRY_CAST(n_txt AS INTEGER) IS NOT NULL
    AND regexp_full_match(a_txt, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND length(user_id) > 0 AND length(order_id) > 0 AND length(product_id) > 0
), sent AS (
  SELECT user_id, amount, epoch_us(min(record_time)) AS t
  FROM o GROUP BY user_id, order_id, category_id, product_id, product_num, amount
), placed AS (
  SELECT s.amount, CASE WHEN s.t - n.t <= 1800000000 THEN n.visit END AS visit,
         CASE WHEN s.t - n.t <= 1800000000 THEN n.user_id END AS visitor
  FROM sent s ASOF LEFT JOIN numbered n ON s.user_id = CAST(n.user_id AS VARCHAR) AND s.t >= n.t
), bought AS (
  SELECT visitor, visit, count(*) AS orders, sum(amount) AS amount FROM placed GROUP BY ALL
), visits AS (
  SELECT user_id, visit, first(url ORDER BY t, seq) AS entry_url FROM numbered GROUP BY ALL
)
SELECT entry_url, count(v.user_id) AS visits, CAST(count(b.visit) AS BIGINT) AS buying_visits,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, coalesce(sum(amount), 0) AS amount
FROM visits v FULL JOIN bought b ON v.user_id = b.visitor AND v.visit = b.visit
GROUP BY entry_url
