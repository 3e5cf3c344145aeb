-- Child rows, repeats included, whose parent key is missing, per child table.
SELECT 'persons' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(NOT EXISTS (SELECT 1 FROM units AS u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr)) AS BIGINT) AS orphan_rows
FROM persons AS c
UNION ALL
SELECT 'charges', CAST(count(*) AS BIGINT),
       CAST(count_if(NOT EXISTS (SELECT 1 FROM persons AS p WHERE p.crash_id = c.crash_id AND p.unit_nbr = c.unit_nbr AND p.prsn_nbr = c.prsn_nbr)) AS BIGINT)
FROM charges AS c
UNION ALL
SELECT 'endorsements', CAST(count(*) AS BIGINT),
       CAST(count_if(NOT EXISTS (SELECT 1 FROM units AS u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr)) AS BIGINT)
FROM endorsements AS c
UNION ALL
SELECT 'restrictions', CAST(count(*) AS BIGINT),
       CAST(count_if(NOT EXISTS (SELECT 1 FROM units AS u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr)) AS BIGINT)
FROM restrictions AS c
UNION ALL
SELECT 'damages', CAST(count(*) AS BIGINT),
       CAST(count_if(NOT EXISTS (SELECT 1 FROM units AS u WHERE u.crash_id = c.crash_id)) AS BIGINT)
FROM damages AS c
