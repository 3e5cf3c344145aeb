"""Declared schemas, grains and table names of the six crash tables, and of crash times and places.

A crash is identified by ``crash_id``; ``crashes`` adds only its time and place.  Units
(vehicles and other road users) are keyed by ``(crash_id, unit_nbr)``,
persons by ``(crash_id, unit_nbr, prsn_nbr)``.  Nothing in the delivered
files enforces these keys, so every analysis states the exact projection it
de-duplicates on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _struct(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


UNITS = _struct(
    "crash_id bigint, unit_nbr int, unit_desc_id string, veh_parked_fl string,"
    " veh_hnr_fl string, veh_lic_state_id string, vin string, veh_mod_year string,"
    " veh_color_id string, veh_make_id string, veh_mod_id string, veh_body_styl_id string,"
    " emer_respndr_fl string, ownr_zip string, fin_resp_proof_id string,"
    " fin_resp_type_id string, veh_dmag_area_1_id string, veh_dmag_scl_1_id string,"
    " force_dir_1_id string, veh_dmag_area_2_id string, veh_dmag_scl_2_id string,"
    " force_dir_2_id string, veh_inventoried_fl string, veh_transp_name string,"
    " veh_transp_dest string, contrib_factr_1_id string, contrib_factr_2_id string,"
    " contrib_factr_p1_id string, veh_trvl_dir_id string, first_harm_evt_inv_id string,"
    " incap_injry_cnt int, nonincap_injry_cnt int, poss_injry_cnt int, non_injry_cnt int,"
    " unkn_injry_cnt int, tot_injry_cnt int, death_cnt int"
)

PERSONS = _struct(
    "crash_id bigint, unit_nbr int, prsn_nbr int, prsn_type_id string,"
    " prsn_occpnt_pos_id string, prsn_injry_sev_id string, prsn_age string,"
    " prsn_ethnicity_id string, prsn_gndr_id string, prsn_ejct_id string,"
    " prsn_rest_id string, prsn_airbag_id string, prsn_helmet_id string,"
    " prsn_sol_fl string, prsn_alc_spec_type_id string, prsn_alc_rslt_id string,"
    " prsn_bac_test_rslt string, prsn_drg_spec_type_id string, prsn_drg_rslt_id string,"
    " drvr_drg_cat_1_id string, prsn_death_time string, incap_injry_cnt int,"
    " nonincap_injry_cnt int, poss_injry_cnt int, non_injry_cnt int, unkn_injry_cnt int,"
    " tot_injry_cnt int, death_cnt int, drvr_lic_type_id string, drvr_lic_state_id string,"
    " drvr_lic_cls_id string, drvr_zip string"
)

CHARGES = _struct(
    "crash_id bigint, unit_nbr int, prsn_nbr int, charge string, citation_nbr string"
)

DAMAGES = _struct("crash_id bigint, damaged_property string")

ENDORSEMENTS = _struct("crash_id bigint, unit_nbr int, drvr_lic_endors_id string")

RESTRICTIONS = _struct("crash_id bigint, unit_nbr int, drvr_lic_restric_id string")

CRASHES = _struct(
    "crash_id bigint, crash_time timestamp_ntz, cnty_id string, latitude double, longitude double"
)

#: The six tables, in the order reports list them.
SCHEMAS: dict[str, StructType] = {
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: The six tables and the times and places of crashes, which deliveries may lack.
STORED_SCHEMAS: dict[str, StructType] = {**SCHEMAS, "crashes": CRASHES}

UNIT_KEY = ("crash_id", "unit_nbr")
PERSON_KEY = ("crash_id", "unit_nbr", "prsn_nbr")

#: Intended grain of each table.  The narrow tables have no key narrower
#: than the whole row.
GRAINS: dict[str, tuple[str, ...]] = {
    "units": UNIT_KEY,
    "persons": PERSON_KEY,
    "charges": tuple(CHARGES.fieldNames()),
    "damages": tuple(DAMAGES.fieldNames()),
    "endorsements": tuple(ENDORSEMENTS.fieldNames()),
    "restrictions": tuple(RESTRICTIONS.fieldNames()),
}

#: Unit columns that hold numbers delivered as text.
UNIT_NUMERIC_TEXT = ("veh_mod_year", "force_dir_1_id", "force_dir_2_id", "fin_resp_proof_id")


def type_name(data_type: DataType) -> str:
    """Short SQL name of a column type: 'bigint', 'int' or 'string'."""
    return data_type.simpleString()
