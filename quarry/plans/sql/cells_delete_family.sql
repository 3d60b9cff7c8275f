-- Stored versions minus the families named by delete_family edits.
WITH stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM stored GROUP BY row_key, family, qualifier
),
e AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_n FROM cell_edits)
SELECT s.row_key, s.family, s.qualifier, s.version, s.value FROM stored s
ANTI JOIN (SELECT row_key, family FROM e WHERE op_n = 'delete_family') t USING (row_key, family)
