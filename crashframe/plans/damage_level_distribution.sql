-- Units per worst damage level read from the two damage-scale texts.
WITH rows AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id FROM units
), levels AS (
    SELECT crash_id, unit_nbr,
           greatest(TRY_CAST(regexp_extract(veh_dmag_scl_1_id, 'DAMAGED\s*(\d+)', 1) AS INTEGER),
                    TRY_CAST(regexp_extract(veh_dmag_scl_2_id, 'DAMAGED\s*(\d+)', 1) AS INTEGER)) AS worst_level
    FROM rows
)
SELECT worst_level, CAST(count(DISTINCT (crash_id, unit_nbr)) AS BIGINT) AS units
FROM levels GROUP BY worst_level
