-- Per table: all rows, distinct whole rows and exact duplicate rows.
SELECT 'units' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS BIGINT) AS duplicate_rows
FROM units
UNION ALL
SELECT 'persons' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS BIGINT) AS duplicate_rows
FROM persons
UNION ALL
SELECT 'charges' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) AS BIGINT) AS duplicate_rows
FROM charges
UNION ALL
SELECT 'damages' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM damages)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)) AS BIGINT) AS duplicate_rows
FROM damages
UNION ALL
SELECT 'endorsements' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements)) AS BIGINT) AS duplicate_rows
FROM endorsements
UNION ALL
SELECT 'restrictions' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)) AS BIGINT) AS duplicate_rows
FROM restrictions
