-- One typed row per row key, from the newest version of each cell.
WITH newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM cells GROUP BY ALL
), r AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'user_id') AS user_id,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'order_id') AS order_id,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'categroy_id') AS c,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'amount') AS a,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'status') AS status,
    max(value) FILTER (WHERE family = 'order' AND qualifier = 'note') AS note,
    max(value) FILTER (WHERE family = 'product' AND qualifier = 'product_id') AS product_id,
    max(value) FILTER (WHERE family = 'product' AND qualifier = 'product_num') AS n,
    CASE WHEN regexp_full_match(row_key, '(?s).*[0-9]{19}')
         THEN 9223372036854775807 - TRY_CAST(right(row_key, 19) AS BIGINT) END AS ms
  FROM newest GROUP BY row_key
)
SELECT row_key, CASE WHEN ms BETWEEN 0 AND 253402300799999 THEN make_timestamp(ms * 1000) END AS placed_at,
       user_id, order_id,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id,
       CASE WHEN regexp_full_match(a, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a AS DOUBLE) END AS amount,
       status, note, product_id,
       CASE WHEN regexp_full_match(n, '-?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS product_num
FROM r
