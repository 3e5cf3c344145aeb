-- One row per crash found in any table, with its counts per table, NULL counts as 0.
WITH crashes AS (
    SELECT crash_id FROM units UNION SELECT crash_id FROM persons UNION SELECT crash_id FROM charges
    UNION SELECT crash_id FROM damages UNION SELECT crash_id FROM endorsements UNION SELECT crash_id FROM restrictions
), u AS (
    SELECT crash_id, count(DISTINCT unit_nbr) AS unit_count FROM units GROUP BY crash_id
), ud AS (
    SELECT crash_id, sum(coalesce(tot_injry_cnt, 0)) AS injuries, sum(coalesce(death_cnt, 0)) AS deaths
    FROM (SELECT DISTINCT crash_id, unit_nbr, tot_injry_cnt, death_cnt FROM units) GROUP BY crash_id
), p AS (
    SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM persons) GROUP BY crash_id
), c AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY crash_id
), d AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM damages) GROUP BY crash_id
), e AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM endorsements) GROUP BY crash_id
), r AS (SELECT crash_id, count(*) AS n FROM (SELECT DISTINCT * FROM restrictions) GROUP BY crash_id
)
SELECT k.crash_id,
       CAST(coalesce(u.unit_count, 0) AS BIGINT) AS unit_count,
       CAST(coalesce(p.n, 0) AS BIGINT) AS person_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS charge_count,
       CAST(coalesce(d.n, 0) AS BIGINT) AS damage_count,
       CAST(coalesce(e.n, 0) AS BIGINT) AS endorsement_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS restriction_count,
       CAST(coalesce(ud.injuries, 0) AS BIGINT) AS injuries,
       CAST(coalesce(ud.deaths, 0) AS BIGINT) AS deaths
FROM crashes AS k
LEFT JOIN u USING (crash_id) LEFT JOIN ud USING (crash_id) LEFT JOIN p USING (crash_id)
LEFT JOIN c USING (crash_id) LEFT JOIN d USING (crash_id) LEFT JOIN e USING (crash_id)
LEFT JOIN r USING (crash_id)
