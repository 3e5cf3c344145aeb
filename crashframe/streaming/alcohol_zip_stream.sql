-- Final running counts: distinct alcohol-related crashes per driver ZIP, every ZIP.
WITH alcohol_units AS (
    SELECT DISTINCT crash_id, unit_nbr FROM units
    WHERE contains(upper(contrib_factr_1_id), 'ALCOHOL') OR contains(upper(contrib_factr_2_id), 'ALCOHOL')
)
SELECT p.drvr_zip, CAST(count(DISTINCT p.crash_id) AS BIGINT) AS crash_count
FROM persons AS p JOIN alcohol_units AS a ON p.crash_id = a.crash_id AND p.unit_nbr = a.unit_nbr
WHERE p.drvr_zip IS NOT NULL
GROUP BY p.drvr_zip
