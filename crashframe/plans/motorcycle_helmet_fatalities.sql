-- Riders of motorcycle units and killed riders per normalised helmet value.
WITH moto AS (
    SELECT DISTINCT crash_id, unit_nbr FROM units WHERE contains(upper(veh_body_styl_id), 'MOTORCYCLE')
), riders AS (
    SELECT upper(regexp_replace(p.prsn_helmet_id, '^\s+|\s+$', '', 'g')) AS helmet,
           p.crash_id, p.unit_nbr, p.prsn_nbr,
           bool_or(coalesce(upper(regexp_replace(p.prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) = 'KILLED', false)) AS killed
    FROM persons AS p JOIN moto AS m ON p.crash_id = m.crash_id AND p.unit_nbr = m.unit_nbr
    GROUP BY ALL
)
SELECT helmet, CAST(count(*) AS BIGINT) AS riders, CAST(count_if(killed) AS BIGINT) AS killed
FROM riders GROUP BY helmet
