-- Persons by whether their unit names an alcohol factor and by their normalised alcohol result.
WITH alcohol_units AS (
    SELECT DISTINCT crash_id, unit_nbr FROM units
    WHERE contains(upper(contrib_factr_1_id), 'ALCOHOL') OR contains(upper(contrib_factr_1_id), 'DRINKING')
       OR contains(upper(contrib_factr_2_id), 'ALCOHOL') OR contains(upper(contrib_factr_2_id), 'DRINKING')
       OR contains(upper(contrib_factr_p1_id), 'ALCOHOL') OR contains(upper(contrib_factr_p1_id), 'DRINKING')
), people AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_alc_rslt_id FROM persons
)
SELECT a.crash_id IS NOT NULL AS alcohol_factor,
       upper(regexp_replace(p.prsn_alc_rslt_id, '^\s+|\s+$', '', 'g')) AS alcohol_result,
       CAST(count(DISTINCT (p.crash_id, p.unit_nbr, p.prsn_nbr)) AS BIGINT) AS persons
FROM people AS p LEFT JOIN alcohol_units AS a ON p.crash_id = a.crash_id AND p.unit_nbr = a.unit_nbr
GROUP BY ALL
