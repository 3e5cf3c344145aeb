-- Each column's stored type and how many non-NULL values are whole numbers (optional '-', digits only).
WITH audit AS (
SELECT 'units' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM units) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'persons' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM persons) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'charges' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM charges) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'damages' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM damages) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'endorsements' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM endorsements) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'restrictions' AS table_name, column_name,
       CAST(count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS integer_values,
       CAST(count(v) - count_if(regexp_matches(v, '^-?[0-9]+$')) AS BIGINT) AS other_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM restrictions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
)
SELECT a.table_name, a.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       a.integer_values, a.other_values
FROM audit AS a
JOIN information_schema.columns AS c ON c.table_name = a.table_name AND c.column_name = a.column_name
