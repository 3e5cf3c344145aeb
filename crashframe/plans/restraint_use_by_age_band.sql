-- Per ten-year age band (digits-only ages 0 to 110) and normalised restraint:
-- persons, killed persons, killed share and share of the band's persons.
WITH rows AS (
    SELECT crash_id, unit_nbr, prsn_nbr,
           CASE WHEN regexp_full_match(prsn_age, '[0-9]+') AND TRY_CAST(prsn_age AS INTEGER) BETWEEN 0 AND 110
                THEN TRY_CAST(prsn_age AS INTEGER) // 10 * 10 END AS age_band,
           upper(regexp_replace(prsn_rest_id, '^\s+|\s+$', '', 'g')) AS restraint,
           coalesce(upper(regexp_replace(prsn_injry_sev_id, '^\s+|\s+$', '', 'g')) = 'KILLED', false) AS killed
    FROM persons
),
per_person AS (
    SELECT age_band, crash_id, unit_nbr, prsn_nbr, bool_or(killed) AS killed
    FROM rows GROUP BY age_band, crash_id, unit_nbr, prsn_nbr
),
per_restraint AS (
    SELECT DISTINCT age_band, restraint, crash_id, unit_nbr, prsn_nbr FROM rows
),
counts AS (
    SELECT r.age_band, r.restraint, count(*) AS persons, count_if(p.killed) AS killed
    FROM per_restraint r JOIN per_person p
      ON r.age_band IS NOT DISTINCT FROM p.age_band AND r.crash_id IS NOT DISTINCT FROM p.crash_id
     AND r.unit_nbr IS NOT DISTINCT FROM p.unit_nbr AND r.prsn_nbr IS NOT DISTINCT FROM p.prsn_nbr
    GROUP BY r.age_band, r.restraint
),
bands AS (
    SELECT age_band, count(*) AS band_persons FROM per_person GROUP BY age_band
)
SELECT CAST(c.age_band AS INTEGER) AS age_band, c.restraint, CAST(c.persons AS BIGINT) AS persons,
       CAST(c.killed AS BIGINT) AS killed, c.killed / c.persons AS killed_share,
       c.persons / b.band_persons AS band_share
FROM counts c JOIN bands b ON c.age_band IS NOT DISTINCT FROM b.age_band
