-- Units whose total injury count differs from the sum of the three injury-class counts.
SELECT DISTINCT crash_id, unit_nbr, tot_injry_cnt,
       CAST(incap_injry_cnt AS BIGINT) + nonincap_injry_cnt + poss_injry_cnt AS parts_sum
FROM units
WHERE incap_injry_cnt IS NOT NULL AND nonincap_injry_cnt IS NOT NULL
  AND poss_injry_cnt IS NOT NULL AND tot_injry_cnt IS NOT NULL
  AND tot_injry_cnt <> CAST(incap_injry_cnt AS BIGINT) + nonincap_injry_cnt + poss_injry_cnt
