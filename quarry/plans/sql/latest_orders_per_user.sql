-- Each user's five newest orders, ranked by row key.
WITH stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM stored GROUP BY row_key, family, qualifier
),
e AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_n FROM cell_edits)
, rows_ AS (
  SELECT row_key,
         max(value) FILTER (WHERE qualifier = 'user_id') AS user_id,
         max(value) FILTER (WHERE qualifier = 'order_id') AS order_id,
         max(value) FILTER (WHERE qualifier = 'amount') AS amount_txt
  FROM newest WHERE family = 'order' GROUP BY row_key
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY row_key) AS rank
  FROM rows_ WHERE user_id IS NOT NULL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, row_key, order_id,
       CASE WHEN regexp_full_match(amount_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(amount_txt AS DOUBLE) END AS amount
FROM ranked WHERE rank <= 5
