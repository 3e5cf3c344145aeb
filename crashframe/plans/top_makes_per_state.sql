-- The three makes with most distinct units in each plate state.
WITH counts AS (
    SELECT veh_lic_state_id, veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS units
    FROM units GROUP BY veh_lic_state_id, veh_make_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY veh_lic_state_id ORDER BY units DESC, veh_make_id ASC NULLS LAST) AS make_rank
    FROM counts
)
SELECT veh_lic_state_id, CAST(make_rank AS INTEGER) AS make_rank, veh_make_id, CAST(units AS BIGINT) AS units
FROM ranked WHERE make_rank <= 3
