-- Distinct values, NULL included, of the label and flag columns (names ending _id or _fl) of units and persons.
SELECT DISTINCT 'units' AS table_name, column_name, column_value
FROM (SELECT CAST(COLUMNS(lambda c: (suffix(c, '_id') OR suffix(c, '_fl')) AND c <> 'crash_id') AS VARCHAR) FROM units)
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT DISTINCT 'persons' AS table_name, column_name, column_value
FROM (SELECT CAST(COLUMNS(lambda c: (suffix(c, '_id') OR suffix(c, '_fl')) AND c <> 'crash_id') AS VARCHAR) FROM persons)
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
