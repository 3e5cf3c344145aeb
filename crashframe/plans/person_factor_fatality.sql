-- Persons and killed persons per normalised value of six protective and test columns.
WITH long AS (
    SELECT crash_id, unit_nbr, prsn_nbr, column_name,
           upper(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS factor_value,
           coalesce(upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) = 'KILLED', false) AS killed
    FROM (SELECT crash_id, unit_nbr, prsn_nbr, prsn_injry_sev_id, prsn_rest_id, prsn_airbag_id, prsn_helmet_id,
                 prsn_ejct_id, prsn_alc_rslt_id, prsn_drg_rslt_id FROM persons)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (prsn_rest_id, prsn_airbag_id, prsn_helmet_id, prsn_ejct_id,
                                                 prsn_alc_rslt_id, prsn_drg_rslt_id))
), per_person AS (
    SELECT column_name, factor_value, crash_id, unit_nbr, prsn_nbr, bool_or(killed) AS killed
    FROM long GROUP BY ALL
)
SELECT column_name, factor_value, CAST(count(*) AS BIGINT) AS persons, CAST(count_if(killed) AS BIGINT) AS killed,
       count_if(killed) / count(*) AS killed_share
FROM per_person GROUP BY column_name, factor_value
