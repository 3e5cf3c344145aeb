"""The ten headline analyses of the crash tables.

Each analysis takes DataFrames and returns one lazy DataFrame; nothing runs
until the caller acts.  Every analysis first projects the columns it needs
and de-duplicates them, so repeated rows and units reported twice with other
damage areas count once.  Which entity is counted matters: persons
(:func:`male_fatality_crashes`), units (:func:`two_wheeler_units`),
unit-person pairs, crashes or charges.

Rankings break ties by label ascending with NULL last, so answers are
repeatable.  The ``ranked_*`` variants keep the position as ``answer_rank``
for the headline summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import (
    any_of,
    contains_ci,
    damage_level,
    equals_ci,
    excluding,
    in_ci,
)
from crashframe.operators.relational import (
    keep_frequent_values,
    rank_slice,
    ranking_order,
    shuffled,
    top_k,
    top_per_group,
    with_rank,
)
from crashframe.schema import PERSON_KEY, UNIT_KEY

UNIT = list(UNIT_KEY)
PERSON = list(PERSON_KEY)

# Licence types that count as licensed for the hit-and-run analysis.
HIT_AND_RUN_LICENCES = ("COMMERCIAL DRIVER LIC.", "OCCUPATIONAL", "DRIVER LICENSE")
# Person types that count as the driver of a hit-and-run unit.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")
# Licence types that count as licensed for the speeding analysis.
SPEEDING_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Body-style placeholders left out of the ethnicity analysis (exact spelling,
# two spaces after OTHER).
BODY_STYLE_PLACEHOLDERS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicity placeholders left out of the ethnicity analysis.
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN", "OTHER")
# Colour and plate-state placeholders left out of the frequency lists.
COLOUR_PLACEHOLDERS = ("NA", "99")
PLATE_STATE_PLACEHOLDERS = ("NA", "98")


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than ``more_than`` males were killed.

    Counts distinct (person, gender, severity) combinations whose gender is
    'MALE' and severity 'KILLED' after upper-casing.  ``death_cnt`` is not
    consulted.  Columns: crash_id, cnt.
    """
    killed_males = (
        persons.select(*PERSON, "prsn_gndr_id", "prsn_injry_sev_id")
        .where(equals_ci("prsn_gndr_id", "MALE") & equals_ci("prsn_injry_sev_id", "KILLED"))
        .distinct()
    )
    return (
        killed_males.groupBy("crash_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > more_than)
    )


def two_wheeler_units(units: DataFrame) -> DataFrame:
    """Units whose body style contains 'MOTORCYCLE' in any case.

    Columns: crash_id, unit_nbr, veh_body_styl_id (as spelled).
    """
    return (
        units.select(*UNIT, "veh_body_styl_id")
        .where(contains_ci("veh_body_styl_id", "MOTORCYCLE"))
        .distinct()
    )


def _fatal_no_airbag_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    cars = (
        units.select(*UNIT, "veh_body_styl_id", "veh_make_id")
        .where(contains_ci("veh_body_styl_id", "CAR"))
        .distinct()
    )
    dead_drivers = (
        persons.select(*PERSON, "prsn_type_id", "prsn_airbag_id", "death_cnt", "prsn_injry_sev_id")
        .where(
            equals_ci("prsn_type_id", "DRIVER")
            & equals_ci("prsn_airbag_id", "NOT DEPLOYED")
            & equals_ci("prsn_injry_sev_id", "KILLED")
        )
        .distinct()
    )
    return (
        cars.join(shuffled(dead_drivers), UNIT, "inner")
        .groupBy("veh_make_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def ranked_top_makes_fatal_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    counts = _fatal_no_airbag_counts(units, persons)
    order = ranking_order("pairs", "veh_make_id")
    return with_rank(top_k(counts, "pairs", "veh_make_id", k), order, name="answer_rank")


def top_makes_fatal_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Five car makes with most killed drivers whose airbag did not deploy.

    A car is a body style containing 'CAR' (police cars too).  Only the dead
    driver's own unit counts.  Column: veh_make_id.
    """
    counts = _fatal_no_airbag_counts(units, persons)
    return top_k(counts, "pairs", "veh_make_id", k).select("veh_make_id")


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run units (flag exactly 'Y') paired with their licensed driver.

    Columns: crash_id, unit_nbr, veh_hnr_fl, prsn_nbr, prsn_type_id,
    drvr_lic_type_id.
    """
    fled = units.select(*UNIT, "veh_hnr_fl").where(F.col("veh_hnr_fl") == "Y").distinct()
    licensed = (
        persons.select(*PERSON, "prsn_type_id", "drvr_lic_type_id")
        .where(in_ci("prsn_type_id", DRIVER_TYPES) & in_ci("drvr_lic_type_id", HIT_AND_RUN_LICENCES))
        .distinct()
    )
    return fled.join(shuffled(licensed), UNIT, "inner").select(
        *UNIT, "veh_hnr_fl", "prsn_nbr", "prsn_type_id", "drvr_lic_type_id"
    )


def _no_female_state_counts(persons: DataFrame) -> DataFrame:
    rows = persons.select(*PERSON, "prsn_type_id", "drvr_lic_state_id", "prsn_gndr_id")
    # One row per crash on each side: the crash/state pairs and the crashes
    # with a female.  A bulk crash with thousands of persons collapses to a
    # handful of rows before the anti-join.
    crash_states = rows.select("crash_id", "drvr_lic_state_id").distinct()
    female_crashes = rows.where(equals_ci("prsn_gndr_id", "FEMALE")).select("crash_id").distinct()
    return (
        crash_states.join(shuffled(female_crashes), "crash_id", "left_anti")
        .groupBy("drvr_lic_state_id")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


def ranked_top_state_no_female(persons: DataFrame, k: int = 1) -> DataFrame:
    order = ranking_order("crashes", "drvr_lic_state_id")
    best = top_k(_no_female_state_counts(persons), "crashes", "drvr_lic_state_id", k)
    return with_rank(best, order, name="answer_rank")


def top_state_no_female(persons: DataFrame) -> DataFrame:
    """Driver licence state with most crashes in which no female took part.

    Every row of a crash holding a 'FEMALE' (any case) is removed; states
    are compared as spelled and a crash counts once per state among its
    rows.  Column: drvr_lic_state_id.
    """
    counts = _no_female_state_counts(persons)
    return top_k(counts, "crashes", "drvr_lic_state_id", 1).select("drvr_lic_state_id")


def _make_casualty_totals(units: DataFrame) -> DataFrame:
    return (
        units.select(*UNIT, "veh_make_id", "tot_injry_cnt", "death_cnt")
        .distinct()
        .groupBy("veh_make_id")
        .agg(
            (F.sum("tot_injry_cnt") + F.sum("death_cnt")).alias("total_injuries_count")
        )
    )


def ranked_makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    order = ranking_order("total_injuries_count", "veh_make_id")
    sliced = rank_slice(_make_casualty_totals(units), "total_injuries_count", "veh_make_id", first, last)
    return with_rank(sliced, order, name="answer_rank")


def makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by injuries plus deaths.

    The total is ``sum(tot_injry_cnt) + sum(death_cnt)`` over distinct
    (unit, make, counts) rows; it is NULL when either sum has no value, and
    NULL totals rank last.  Columns: veh_make_id, total_injuries_count.
    """
    return rank_slice(_make_casualty_totals(units), "total_injuries_count", "veh_make_id", first, last)


def _style_ethnicity_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    styles = (
        units.select(*UNIT, "veh_body_styl_id")
        .where(excluding("veh_body_styl_id", BODY_STYLE_PLACEHOLDERS))
        .distinct()
    )
    ethnicities = (
        persons.select(*PERSON, "prsn_ethnicity_id")
        .where(excluding("prsn_ethnicity_id", ETHNICITY_PLACEHOLDERS))
        .distinct()
    )
    return (
        styles.join(shuffled(ethnicities), UNIT, "inner")
        .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity per body style, ties to the ethnicity sorting first.

    Placeholders are dropped on both sides (case-sensitive, untrimmed).
    Columns: veh_body_styl_id, prsn_ethnicity_id.
    """
    counts = _style_ethnicity_pairs(units, persons)
    best = top_per_group(counts, ["veh_body_styl_id"], ranking_order("pairs", "prsn_ethnicity_id"))
    return best.select("veh_body_styl_id", "prsn_ethnicity_id")


def _alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    alcohol_units = (
        units.select(*UNIT, "contrib_factr_1_id", "contrib_factr_2_id")
        .where(
            any_of(
                [contains_ci("contrib_factr_1_id", "ALCOHOL"), contains_ci("contrib_factr_2_id", "ALCOHOL")]
            )
        )
        .select(*UNIT)
        .distinct()
    )
    zips = persons.select(*PERSON, "drvr_zip").where(F.col("drvr_zip").isNotNull()).distinct()
    return (
        zips.join(shuffled(alcohol_units), UNIT, "left_semi")
        .select("drvr_zip", "crash_id")
        .distinct()
        .groupBy("drvr_zip")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )


def ranked_top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    order = ranking_order("crash_count", "drvr_zip")
    best = top_k(_alcohol_zip_counts(units, persons), "crash_count", "drvr_zip", k)
    return with_rank(best, order, name="answer_rank")


def top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Five driver ZIP codes with most crashes where alcohol contributed.

    A unit is alcohol-related when either of its first two factors contains
    'ALCOHOL' (any case).  ZIPs are exact text.  Columns: drvr_zip,
    crash_count.
    """
    counts = _alcohol_zip_counts(units, persons)
    return top_k(counts, "crash_count", "drvr_zip", k)


def insured_severe_no_property(units: DataFrame, damages: DataFrame, above: int = 4) -> DataFrame:
    """Crashes with an insured unit damaged above ``above`` and a damages row containing 'NONE'.

    Both conditions of the unit must hold on the same row; the property
    test is case-sensitive.  Each side is reduced to distinct crash ids
    before they meet.  Column: crash_id.
    """
    severe = any_of(
        [damage_level("veh_dmag_scl_1_id") > above, damage_level("veh_dmag_scl_2_id") > above]
    )
    unit_crashes = (
        units.select(*UNIT, "veh_dmag_scl_1_id", "veh_dmag_scl_2_id", "fin_resp_type_id")
        .where(severe & contains_ci("fin_resp_type_id", "INSURANCE"))
        .select("crash_id")
        .distinct()
    )
    damage_crashes = (
        damages.where(F.col("damaged_property").contains("NONE")).select("crash_id").distinct()
    )
    return unit_crashes.join(shuffled(damage_crashes), "crash_id", "left_semi")


def _speeding_make_counts(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    base = units.select(*UNIT, "veh_color_id", "veh_lic_state_id", "veh_make_id").distinct()
    speeding = (
        charges.select(*PERSON, "charge").where(contains_ci("charge", "SPEED")).distinct()
    )
    licensed = (
        persons.select(*PERSON, "drvr_lic_type_id")
        .where(in_ci("drvr_lic_type_id", SPEEDING_LICENCES))
        .distinct()
    )
    # Base rows per (colour, plate state): one small aggregate from which both
    # frequency lists are read, instead of de-duplicating the units twice more.
    pairs = base.groupBy("veh_color_id", "veh_lic_state_id").agg(F.count(F.lit(1)).alias("_rows"))
    common = keep_frequent_values(base, pairs, "veh_color_id", colours, COLOUR_PLACEHOLDERS, "_rows")
    common = keep_frequent_values(
        common, pairs, "veh_lic_state_id", states, PLATE_STATE_PLACEHOLDERS, "_rows"
    )
    return (
        speeding.join(shuffled(licensed), PERSON, "inner")
        .join(shuffled(common), UNIT, "inner")
        .groupBy("veh_make_id")
        .agg(F.count(F.lit(1)).alias("offence_count"))
    )


def ranked_top_speeding_makes(
    units: DataFrame, persons: DataFrame, charges: DataFrame, k: int = 5
) -> DataFrame:
    order = ranking_order("offence_count", "veh_make_id")
    counts = _speeding_make_counts(units, persons, charges)
    return with_rank(top_k(counts, "offence_count", "veh_make_id", k), order, name="answer_rank")


def top_speeding_makes(units: DataFrame, persons: DataFrame, charges: DataFrame, k: int = 5) -> DataFrame:
    """Five makes with most speeding charges on licensed drivers.

    Limited to units whose colour is among the 10 most frequent and plate
    state among the 25 most frequent (placeholders excluded, counted over
    distinct units).  Counts charges, not vehicles.  Columns: veh_make_id,
    offence_count.
    """
    counts = _speeding_make_counts(units, persons, charges)
    return top_k(counts, "offence_count", "veh_make_id", k)
