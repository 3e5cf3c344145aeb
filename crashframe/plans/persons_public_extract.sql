WITH person AS (
  SELECT min(prsn_age) AS age, min(prsn_gndr_id) AS g, min(drvr_zip) AS z, min(prsn_injry_sev_id) AS s
  FROM persons GROUP BY crash_id, unit_nbr, prsn_nbr
), r1 AS (
  SELECT CASE WHEN regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS INT) BETWEEN 0 AND 110
              THEN TRY_CAST(age AS INT) // 10 * 10 END AS age_band,
         upper(trim(g, E' \t\n\x0b\f\r')) AS gender,
         CASE WHEN regexp_full_match(z[1:5], '[0-9]{5}') THEN z[1:5] END AS zip,
         upper(trim(s, E' \t\n\x0b\f\r')) AS severity
  FROM person
), c1 AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender, zip) AS n FROM r1),
r2 AS (SELECT age_band, gender, zip[1:3] AS zip, severity FROM c1 WHERE n < 10),
c2 AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender, zip) AS n FROM r2),
r3 AS (SELECT age_band, gender, NULL::VARCHAR AS zip, severity FROM c2 WHERE n < 10),
c3 AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender) AS n FROM r3),
r4 AS (SELECT NULL::INT AS age_band, gender, zip, severity FROM c3 WHERE n < 10),
c4 AS (SELECT *, count(*) OVER (PARTITION BY gender) AS n FROM r4)
SELECT age_band, gender, zip, severity
FROM (FROM c1 UNION ALL FROM c2 UNION ALL FROM c3 UNION ALL FROM c4)
WHERE n >= 10
