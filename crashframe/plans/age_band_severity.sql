-- Persons per ten-year age band (digits-only ages 0 to 110) and normalised severity.
WITH aged AS (
    SELECT crash_id, unit_nbr, prsn_nbr,
           CASE WHEN regexp_full_match(prsn_age, '[0-9]+') AND TRY_CAST(prsn_age AS INTEGER) BETWEEN 0 AND 110
                THEN TRY_CAST(prsn_age AS INTEGER) // 10 * 10 END AS age_band,
           upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) AS severity
    FROM persons
)
SELECT CAST(age_band AS INTEGER) AS age_band, severity,
       CAST(count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS BIGINT) AS persons
FROM aged GROUP BY age_band, severity
