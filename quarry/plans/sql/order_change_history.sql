-- Each cell's values with the first version of each and of the next one.
WITH c AS (
  SELECT *, value IS DISTINCT FROM lag(value) OVER w OR lag(version) OVER w IS NULL AS starts
  FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells)
  WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version)
), n AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS period FROM c
), p AS (
  SELECT row_key, family, qualifier, period, min(version) AS valid_from, any_value(value) AS value, count(*) AS versions
  FROM n GROUP BY ALL
)
SELECT row_key, family, qualifier, valid_from, lead(valid_from) OVER w AS valid_to, value,
       lag(value) OVER w AS previous_value, versions
FROM p WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY period)
