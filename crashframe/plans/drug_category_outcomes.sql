-- Persons, drug-positive persons and killed persons per normalised drug category.
WITH per_person AS (
    SELECT upper(regexp_replace(drvr_drg_cat_1_id, '^\s+|\s+$', '', 'g')) AS drug_category,
           crash_id, unit_nbr, prsn_nbr,
           bool_or(coalesce(upper(regexp_replace(prsn_drg_rslt_id, '^\s+|\s+$', '', 'g')) = 'POSITIVE', false)) AS positive,
           bool_or(coalesce(upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) = 'KILLED', false)) AS killed
    FROM persons GROUP BY ALL
)
SELECT drug_category, CAST(count(*) AS BIGINT) AS persons, CAST(count_if(positive) AS BIGINT) AS positive,
       CAST(count_if(killed) AS BIGINT) AS killed
FROM per_person GROUP BY drug_category
