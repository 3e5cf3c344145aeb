-- Hit-and-run units (flag exactly Y) paired with their licensed driver.
WITH fled AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_hnr_fl FROM units WHERE veh_hnr_fl = 'Y'
), licensed AS (
    SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_type_id, drvr_lic_type_id
    FROM persons
    WHERE upper(prsn_type_id) IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
      AND upper(drvr_lic_type_id) IN ('COMMERCIAL DRIVER LIC.', 'OCCUPATIONAL', 'DRIVER LICENSE')
)
SELECT f.crash_id, f.unit_nbr, f.veh_hnr_fl, l.prsn_nbr, l.prsn_type_id, l.drvr_lic_type_id
FROM fled AS f JOIN licensed AS l ON f.crash_id = l.crash_id AND f.unit_nbr = l.unit_nbr
