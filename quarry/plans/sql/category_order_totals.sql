-- Orders, units, amount and distinct users per category.
WITH m AS (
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
)
SELECT category_id, count(*) AS orders, CAST(sum(product_num) AS BIGINT) AS units,
       sum(amount) AS amount, count(DISTINCT user_id) AS distinct_users
FROM o GROUP BY category_id
