-- Most severe outcome per crash from casualty sums over distinct unit rows.
SELECT crash_id,
       CASE WHEN sum(coalesce(death_cnt, 0)) > 0 THEN 'fatal'
            WHEN sum(coalesce(incap_injry_cnt, 0)) > 0 THEN 'incapacitating'
            WHEN sum(coalesce(nonincap_injry_cnt, 0)) > 0 THEN 'non_incapacitating'
            WHEN sum(coalesce(poss_injry_cnt, 0)) > 0 THEN 'possible'
            ELSE 'none' END AS severity
FROM (SELECT DISTINCT crash_id, unit_nbr, death_cnt, incap_injry_cnt, nonincap_injry_cnt, poss_injry_cnt FROM units)
GROUP BY crash_id
