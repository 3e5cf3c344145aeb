-- Five driver ZIPs with most crashes in which an alcohol factor was named.
WITH alcohol_units AS (
    SELECT DISTINCT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id
    FROM units
    WHERE contains(upper(contrib_factr_1_id), 'ALCOHOL') OR contains(upper(contrib_factr_2_id), 'ALCOHOL')
), zips AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, drvr_zip FROM persons WHERE drvr_zip IS NOT NULL
)
SELECT z.drvr_zip, CAST(count(DISTINCT z.crash_id) AS BIGINT) AS crash_count
FROM alcohol_units AS a JOIN zips AS z ON a.crash_id = z.crash_id AND a.unit_nbr = z.unit_nbr
GROUP BY z.drvr_zip
ORDER BY crash_count DESC, z.drvr_zip ASC NULLS LAST
LIMIT 5
