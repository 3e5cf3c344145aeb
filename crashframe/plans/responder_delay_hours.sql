-- Deaths and mean hours from crash to death by crash hour and presence of an emergency vehicle.
WITH clocks AS (
    SELECT *, regexp_extract(trim(prsn_death_time, E' \t\n\r'), '^([0-9]{1,2}):([0-5][0-9])( [AaPp][Mm])?$', ['h', 'm', 'half']) AS c
    FROM persons
),
reports AS (
    SELECT crash_id, unit_nbr, prsn_nbr, upper(prsn_injry_sev_id) = 'KILLED' AS killed,
        CASE
            WHEN c.half = '' AND TRY_CAST(c.h AS INT) <= 23 THEN TRY_CAST(c.h AS INT) * 60 + TRY_CAST(c.m AS INT)
            WHEN c.half <> '' AND TRY_CAST(c.h AS INT) BETWEEN 1 AND 12
            THEN (TRY_CAST(c.h AS INT) % 12 + if(upper(c.half) = ' PM', 12, 0)) * 60 + TRY_CAST(c.m AS INT)
        END AS clock
    FROM clocks
),
times AS (SELECT crash_id, min(crash_time) AS t FROM crashes GROUP BY crash_id),
dead AS (
    SELECT r.crash_id, hour(any_value(t)) AS crash_hour,
        min((clock - hour(t) * 60 - minute(t) + 1440) % 1440) / 60.0 AS delay
    FROM reports r LEFT JOIN times USING (crash_id)
    GROUP BY r.crash_id, unit_nbr, prsn_nbr
    HAVING bool_or(killed)
)
SELECT crash_hour,
    crash_id IN (SELECT crash_id FROM units WHERE upper(trim(emer_respndr_fl)) = 'Y') AS responder_present,
    count(*) AS deaths, avg(delay) AS mean_delay_hours
FROM dead
GROUP BY ALL
