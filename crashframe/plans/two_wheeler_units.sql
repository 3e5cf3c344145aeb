-- Distinct units whose body style contains MOTORCYCLE in any case.
SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id
FROM units
WHERE contains(upper(veh_body_styl_id), 'MOTORCYCLE')
