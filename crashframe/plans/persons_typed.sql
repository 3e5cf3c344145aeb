-- Distinct persons rows with age as integer and blood alcohol as double (strict text forms only).
SELECT * REPLACE (
    CASE WHEN regexp_full_match(prsn_age, '-?[0-9]+') THEN TRY_CAST(prsn_age AS INTEGER) END AS prsn_age,
    CASE WHEN regexp_full_match(prsn_bac_test_rslt, '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(prsn_bac_test_rslt AS DOUBLE) END AS prsn_bac_test_rslt
)
FROM (SELECT DISTINCT * FROM persons)
