-- Views and orders of each known user per minute.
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
), k AS (
  SELECT user_id, min(name) AS name FROM known_users GROUP BY user_id
), both_feeds AS (
  SELECT date_trunc('minute', arrived_at) AS minute_start, CAST(user_id AS VARCHAR) AS u, 1 AS views,
         CAST(status <> 200 AS INTEGER) AS errors, 0 AS orders, 0.0::DOUBLE AS amount FROM v
  UNION ALL
  SELECT date_trunc('minute', record_time), user_id, 0, 0, 1, amount FROM o
)
SELECT minute_start, user_id, name, CAST(sum(views) AS BIGINT) AS views, CAST(sum(errors) AS BIGINT) AS errors,
       CAST(sum(orders) AS BIGINT) AS orders, sum(amount) AS amount
FROM both_feeds JOIN k ON u = CAST(user_id AS VARCHAR) GROUP BY minute_start, user_id, name
