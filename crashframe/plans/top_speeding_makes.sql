-- Five makes with most speeding charges on licensed drivers, within common colours and plate states.
WITH base AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_color_id, veh_lic_state_id, veh_make_id FROM units
), top_colours AS (
    SELECT veh_color_id FROM base
    WHERE veh_color_id IS NOT NULL AND veh_color_id NOT IN ('NA', '99')
    GROUP BY veh_color_id ORDER BY count(*) DESC, veh_color_id ASC LIMIT 10
), top_states AS (
    SELECT veh_lic_state_id FROM base
    WHERE veh_lic_state_id IS NOT NULL AND veh_lic_state_id NOT IN ('NA', '98')
    GROUP BY veh_lic_state_id ORDER BY count(*) DESC, veh_lic_state_id ASC LIMIT 25
), speeding AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, charge
    FROM charges WHERE contains(upper(charge), 'SPEED')
), licensed AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, drvr_lic_type_id
    FROM persons WHERE upper(drvr_lic_type_id) IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
)
SELECT b.veh_make_id, CAST(count(*) AS BIGINT) AS offence_count
FROM speeding AS s
JOIN licensed AS l ON s.crash_id = l.crash_id AND s.unit_nbr = l.unit_nbr AND s.prsn_nbr = l.prsn_nbr
JOIN base AS b ON s.crash_id = b.crash_id AND s.unit_nbr = b.unit_nbr
WHERE b.veh_color_id IN (SELECT veh_color_id FROM top_colours)
  AND b.veh_lic_state_id IN (SELECT veh_lic_state_id FROM top_states)
GROUP BY b.veh_make_id
ORDER BY offence_count DESC, b.veh_make_id ASC NULLS LAST
LIMIT 5
