-- Distinct values of every column of every table, NULL counted as one value.
SELECT 'units' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM units) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'persons' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM persons) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'charges' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM charges) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'damages' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM damages) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'endorsements' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM endorsements) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'restrictions' AS table_name, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cardinality
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM restrictions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
