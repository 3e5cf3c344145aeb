-- Persons, charged persons and charged share per normalised injury severity.
WITH per_person AS (
    SELECT DISTINCT upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) AS injury_severity,
           crash_id, unit_nbr, prsn_nbr
    FROM persons
),
charged AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM charges
)
SELECT p.injury_severity, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(c.crash_id) AS BIGINT) AS charged_persons,
       count(c.crash_id) / count(*) AS charged_share
FROM per_person p
LEFT JOIN charged c
  ON p.crash_id = c.crash_id AND p.unit_nbr = c.unit_nbr AND p.prsn_nbr = c.prsn_nbr
GROUP BY p.injury_severity
