-- Per charges column, distinct rows whose value is NULL or exactly '' as text.
SELECT column_name, CAST(missing_rows AS BIGINT) AS missing_rows
FROM (
    SELECT count_if(COLUMNS(*) IS NULL OR CAST(COLUMNS(*) AS VARCHAR) = '')
    FROM (SELECT DISTINCT * FROM charges)
) UNPIVOT (missing_rows FOR column_name IN (COLUMNS(*)))
