-- Distinct units rows with the four numeric-text columns as integers (optional '-' and digits only).
SELECT * REPLACE (
    CASE WHEN regexp_full_match(veh_mod_year, '-?[0-9]+') THEN TRY_CAST(veh_mod_year AS INTEGER) END AS veh_mod_year,
    CASE WHEN regexp_full_match(fin_resp_proof_id, '-?[0-9]+') THEN TRY_CAST(fin_resp_proof_id AS INTEGER) END AS fin_resp_proof_id,
    CASE WHEN regexp_full_match(force_dir_1_id, '-?[0-9]+') THEN TRY_CAST(force_dir_1_id AS INTEGER) END AS force_dir_1_id,
    CASE WHEN regexp_full_match(force_dir_2_id, '-?[0-9]+') THEN TRY_CAST(force_dir_2_id AS INTEGER) END AS force_dir_2_id
)
FROM (SELECT DISTINCT * FROM units)
