-- Crashes linked through shared VINs (trimmed, upper-cased, 17 letters or digits with a letter):
-- each crash of a group of two or more, with the group's smallest crash id and its size.
WITH RECURSIVE vins AS (
    SELECT DISTINCT crash_id, v AS vin
    FROM (SELECT crash_id, upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS v FROM units)
    WHERE regexp_full_match(v, '[A-Z0-9]{17}') AND regexp_matches(v, '[A-Z]')
), edges AS (
    SELECT DISTINCT a.crash_id AS src, b.crash_id AS dst
    FROM vins AS a JOIN vins AS b ON a.vin = b.vin AND a.crash_id <> b.crash_id
), reach(crash_id, other) AS (
    SELECT src, src FROM edges
    UNION
    SELECT e.dst, r.other FROM reach AS r JOIN edges AS e ON r.crash_id = e.src
), groups AS (
    SELECT crash_id, min(other) AS component_id FROM reach GROUP BY crash_id
)
SELECT crash_id, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM groups
