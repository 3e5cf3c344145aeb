-- Units with more than one distinct licence restriction.
SELECT crash_id, unit_nbr, CAST(count(DISTINCT drvr_lic_restric_id) AS BIGINT) AS child_count
FROM restrictions GROUP BY crash_id, unit_nbr HAVING count(DISTINCT drvr_lic_restric_id) > 1
