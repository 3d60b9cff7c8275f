-- Version depth per family and column of the cell table.
WITH stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
per_cell AS (SELECT row_key, family, qualifier, count(*) AS v FROM stored GROUP BY ALL)
SELECT family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS rows,
       CAST(sum(v) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS multi_version_cells,
       max(v) AS max_versions
FROM per_cell GROUP BY ALL
