-- Persons and killed persons per normalised seat position and restraint.
WITH per_person AS (
    SELECT upper(regexp_replace(prsn_occpnt_pos_id, '^\s+|\s+$', '', 'g')) AS seat_position,
           upper(regexp_replace(prsn_rest_id, '^\s+|\s+$', '', 'g')) AS restraint,
           crash_id, unit_nbr, prsn_nbr,
           bool_or(coalesce(upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) = 'KILLED', false)) AS killed
    FROM persons GROUP BY ALL
)
SELECT seat_position, restraint, CAST(count(*) AS BIGINT) AS persons, CAST(count_if(killed) AS BIGINT) AS killed,
       count_if(killed) / count(*) AS killed_share
FROM per_person GROUP BY seat_position, restraint
