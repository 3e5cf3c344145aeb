-- Per body style as spelled: units, units with a row flagged exactly Y, and their share.
WITH per_unit AS (
    SELECT veh_body_styl_id, crash_id, unit_nbr, bool_or(coalesce(veh_hnr_fl = 'Y', false)) AS fled
    FROM units GROUP BY veh_body_styl_id, crash_id, unit_nbr
)
SELECT veh_body_styl_id, CAST(count(*) AS BIGINT) AS units, CAST(count_if(fled) AS BIGINT) AS hit_and_run,
       count_if(fled) / count(*) AS share
FROM per_unit GROUP BY veh_body_styl_id
