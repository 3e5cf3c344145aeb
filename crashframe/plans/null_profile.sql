-- NULL counts of every column of every table, only columns holding NULLs.
SELECT table_name, column_name, null_count FROM (
SELECT 'units' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM units) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'persons' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM persons) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'charges' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM charges) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'damages' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM damages) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'endorsements' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM endorsements) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'restrictions' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM restrictions) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
) AS counts WHERE null_count > 0
