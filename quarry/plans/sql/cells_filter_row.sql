-- Newest cells of rows whose key sorts after '111'.
WITH stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM stored GROUP BY row_key, family, qualifier
),
e AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_n FROM cell_edits)
SELECT row_key, family, qualifier, value, version FROM newest WHERE row_key > '111'
