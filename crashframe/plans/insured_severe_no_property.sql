-- Crashes with an insured unit damaged above level 4 and a damages row containing NONE.
WITH units_levels AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id, fin_resp_type_id
    FROM units
), qualifying AS (
    SELECT crash_id
    FROM units_levels
    WHERE (TRY_CAST(regexp_extract(veh_dmag_scl_1_id, 'DAMAGED\s*(\d+)', 1) AS INTEGER) > 4
        OR TRY_CAST(regexp_extract(veh_dmag_scl_2_id, 'DAMAGED\s*(\d+)', 1) AS INTEGER) > 4)
      AND contains(upper(fin_resp_type_id), 'INSURANCE')
)
SELECT DISTINCT q.crash_id
FROM qualifying AS q
WHERE q.crash_id IN (SELECT crash_id FROM damages WHERE contains(damaged_property, 'NONE'))
