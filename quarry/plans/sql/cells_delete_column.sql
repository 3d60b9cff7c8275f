-- Stored versions minus the newest version of each cell named by a delete_column edit.
WITH stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM stored GROUP BY row_key, family, qualifier
),
e AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_n FROM cell_edits)
, targets AS (SELECT DISTINCT row_key, family, qualifier FROM e WHERE op_n = 'delete_column'),
gone AS (
  SELECT s.row_key, s.family, s.qualifier, max(s.version) AS version
  FROM stored s JOIN targets t USING (row_key, family, qualifier) GROUP BY ALL
)
SELECT s.row_key, s.family, s.qualifier, s.version, s.value FROM stored s
ANTI JOIN gone g USING (row_key, family, qualifier, version)
