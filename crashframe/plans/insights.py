"""Safety reports over the crash tables.

Breakdowns of units, persons and crashes by vehicle, person and licence
attributes.  Labels are either compared as spelled or normalised (outer
white space trimmed, upper-cased; see
:func:`crashframe.functions.expressions.normalize_label`), as each report
says.

Counting distinct entities per category is done in levels: rows are first
reduced to one row per (category, entity) and only then counted per
category.  Each level is an ordinary aggregate with map-side partial
aggregation, so a category or crash holding a large share of the rows is
combined on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.expressions import (
    age_years,
    any_of,
    clock_hour,
    contains_ci,
    damage_level,
    normalize_label,
    normalize_text,
    null_as_zero,
    vin_key,
)
from crashframe.operators.relational import ranking_order, shuffled, top_per_group
from crashframe.schema import PERSON_KEY, UNIT_KEY

UNIT = list(UNIT_KEY)
PERSON = list(PERSON_KEY)

# Person attributes broken down by person_factor_fatality.
PERSON_FACTOR_COLUMNS = (
    "prsn_rest_id",
    "prsn_airbag_id",
    "prsn_helmet_id",
    "prsn_ejct_id",
    "prsn_alc_rslt_id",
    "prsn_drg_rslt_id",
)
# Ethnicities with a column of their own in the body-style cross-table.
CROSSTAB_ETHNICITIES = ("WHITE", "HISPANIC", "BLACK", "ASIAN")
# Contributing-factor columns of a unit.
FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")


def _killed(severity_col: str = "prsn_injry_sev_id"):
    return normalize_label(severity_col) == "KILLED"


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def fatal_crash_ids(units: DataFrame) -> DataFrame:
    """Distinct crash ids with a units row whose death_cnt is above 0."""
    return units.where(F.col("death_cnt") > 0).select("crash_id").distinct()


def fatal_unit_keys(units: DataFrame) -> DataFrame:
    """Distinct unit keys with a units row whose death_cnt is above 0."""
    return units.where(F.col("death_cnt") > 0).select(*UNIT).distinct()


# --- crash level -------------------------------------------------------------


def crash_summary(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    damages: DataFrame,
    endorsements: DataFrame,
    restrictions: DataFrame,
) -> DataFrame:
    """One row per crash found in any table, with its counts per table.

    Each table is reduced to one row per crash, the six results are stacked
    and a final aggregate folds them into one row per crash: one shuffle per
    table plus one, instead of a chain of outer joins.
    """
    zero = F.lit(0).cast("bigint")
    metrics = [
        "unit_count",
        "person_count",
        "charge_count",
        "damage_count",
        "endorsement_count",
        "restriction_count",
        "injuries",
        "deaths",
    ]

    def shaped(df: DataFrame, **values) -> DataFrame:
        return df.select(
            "crash_id", *[values.get(m, zero).cast("bigint").alias(m) for m in metrics]
        )

    unit_rows = units.select(*UNIT, "tot_injry_cnt", "death_cnt").distinct()
    per_unit = unit_rows.groupBy(*UNIT).agg(
        F.sum(null_as_zero("tot_injry_cnt")).alias("inj"),
        F.sum(null_as_zero("death_cnt")).alias("dead"),
    )
    u = per_unit.groupBy("crash_id").agg(
        _count("n"), F.sum("inj").alias("inj"), F.sum("dead").alias("dead")
    )
    p = persons.select("crash_id", "unit_nbr", "prsn_nbr").distinct().groupBy("crash_id").agg(_count("n"))

    def distinct_rows(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy("crash_id").agg(_count("n"))

    stacked = (
        shaped(u, unit_count=F.col("n"), injuries=F.col("inj"), deaths=F.col("dead"))
        .unionByName(shaped(p, person_count=F.col("n")))
        .unionByName(shaped(distinct_rows(charges), charge_count=F.col("n")))
        .unionByName(shaped(distinct_rows(damages), damage_count=F.col("n")))
        .unionByName(shaped(distinct_rows(endorsements), endorsement_count=F.col("n")))
        .unionByName(shaped(distinct_rows(restrictions), restriction_count=F.col("n")))
    )
    return stacked.groupBy("crash_id").agg(*[F.sum(m).alias(m) for m in metrics])


def units_per_crash(units: DataFrame) -> DataFrame:
    """crash_id, unit_count: distinct unit numbers per crash."""
    return units.select(*UNIT).distinct().groupBy("crash_id").agg(_count("unit_count"))


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes have each number of units: unit_count, crash_count."""
    return units_per_crash(units).groupBy("unit_count").agg(_count("crash_count"))


def oversized_crashes(units: DataFrame, more_than: int = 20) -> DataFrame:
    """Crashes with more than ``more_than`` distinct units (bulk records)."""
    return units_per_crash(units).where(F.col("unit_count") > more_than)


def crash_severity_levels(units: DataFrame) -> DataFrame:
    """Each crash's most severe outcome from its units' casualty counts.

    Sums each count per crash over distinct unit rows (NULL as 0) and picks
    fatal, incapacitating, non_incapacitating, possible or none.
    """
    counts = ["death_cnt", "incap_injry_cnt", "nonincap_injry_cnt", "poss_injry_cnt"]
    sums = (
        units.select(*UNIT, *counts)
        .distinct()
        .groupBy("crash_id")
        .agg(*[F.sum(null_as_zero(c)).alias(c) for c in counts])
    )
    severity = (
        F.when(F.col("death_cnt") > 0, "fatal")
        .when(F.col("incap_injry_cnt") > 0, "incapacitating")
        .when(F.col("nonincap_injry_cnt") > 0, "non_incapacitating")
        .when(F.col("poss_injry_cnt") > 0, "possible")
        .otherwise("none")
    )
    return sums.select("crash_id", severity.alias("severity"))


# --- vehicle level -----------------------------------------------------------


def make_casualty_profile(units: DataFrame) -> DataFrame:
    """Per make as spelled: units, crashes, injuries and deaths.

    Sums run over distinct (unit, make, injuries, deaths) rows, NULL as 0.
    """
    rows = units.select(*UNIT, "veh_make_id", "tot_injry_cnt", "death_cnt").distinct()
    per_unit = rows.groupBy("veh_make_id", *UNIT).agg(
        F.sum(null_as_zero("tot_injry_cnt")).alias("injuries"),
        F.sum(null_as_zero("death_cnt")).alias("deaths"),
    )
    per_crash = per_unit.groupBy("veh_make_id", "crash_id").agg(
        _count("units"), F.sum("injuries").alias("injuries"), F.sum("deaths").alias("deaths")
    )
    return per_crash.groupBy("veh_make_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        _count("crashes"),
        F.sum("injuries").cast("bigint").alias("injuries"),
        F.sum("deaths").cast("bigint").alias("deaths"),
    )


def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """Units naming each normalised contributing factor in any of three columns."""
    named = units.select(*UNIT, *FACTOR_COLUMNS).unpivot(
        UNIT, list(FACTOR_COLUMNS), "_column", "factor"
    )
    factors = named.select(*UNIT, normalize_label("factor").alias("factor")).where(
        F.col("factor").isNotNull() & (F.col("factor") != "")
    )
    return factors.distinct().groupBy("factor").agg(_count("unit_count"))


def hit_and_run_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style as spelled: units, units fleeing (flag exactly 'Y') and their share."""
    per_unit = units.groupBy("veh_body_styl_id", *UNIT).agg(
        F.max(F.coalesce(F.col("veh_hnr_fl") == "Y", F.lit(False))).alias("fled")
    )
    return per_unit.groupBy("veh_body_styl_id").agg(
        _count("units"), F.count_if("fled").alias("hit_and_run")
    ).withColumn("share", F.col("hit_and_run") / F.col("units"))


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """VINs found in more than one crash: vin, crash_count, units."""
    keyed = units.select(vin_key("vin").alias("vin"), *UNIT).where(F.col("vin").isNotNull())
    per_crash = keyed.distinct().groupBy("vin", "crash_id").agg(_count("units"))
    return (
        per_crash.groupBy("vin")
        .agg(_count("crash_count"), F.sum("units").cast("bigint").alias("units"))
        .where(F.col("crash_count") > 1)
    )


def model_year_profile(units: DataFrame) -> DataFrame:
    """Units and deaths per model year (four-digit text only, else NULL)."""
    rows = units.select(*UNIT, "veh_mod_year", "death_cnt").distinct()
    year = F.when(F.col("veh_mod_year").rlike(r"^[0-9]{4}\z"), F.col("veh_mod_year").cast("int"))
    per_unit = rows.groupBy(year.alias("model_year"), *UNIT).agg(
        F.sum(null_as_zero("death_cnt")).alias("deaths")
    )
    return per_unit.groupBy("model_year").agg(
        _count("units"), F.sum("deaths").cast("bigint").alias("deaths")
    )


def state_make_rollup(units: DataFrame) -> DataFrame:
    """Units and deaths per plate state and make, per state, and in total.

    Every level is two aggregates: one row per (group, unit) with the
    unit's deaths, then a count and sum per group with map-side partial
    aggregation.  The grand total and a large state therefore never funnel
    all unit keys into one task, as ``count(DISTINCT ...)`` under a rollup
    would.  Deaths are sums over the distinct (unit, state, make, deaths)
    rows, which add up across levels.
    """
    rows = units.select(*UNIT, "veh_lic_state_id", "veh_make_id", "death_cnt").distinct()
    levels = [
        ("state_make", ["veh_lic_state_id", "veh_make_id"]),
        ("state", ["veh_lic_state_id"]),
        ("all", []),
    ]
    parts = []
    for level, group in levels:
        per_unit = rows.groupBy(*group, *UNIT).agg(F.sum(null_as_zero("death_cnt")).alias("_deaths"))
        totals = per_unit.groupBy(*group).agg(
            _count("units"), F.coalesce(F.sum("_deaths"), F.lit(0)).cast("bigint").alias("deaths")
        )
        parts.append(
            totals.select(
                F.lit(level).alias("grouping_level"),
                *[
                    (F.col(c) if c in group else F.lit(None).cast("string")).alias(c)
                    for c in ("veh_lic_state_id", "veh_make_id")
                ],
                "units",
                "deaths",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_makes_per_state(units: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` makes with most units in each plate state, ranked without ties."""
    counts = (
        units.select("veh_lic_state_id", "veh_make_id", *UNIT)
        .distinct()
        .groupBy("veh_lic_state_id", "veh_make_id")
        .agg(_count("units"))
    )
    ranked = top_per_group(
        counts, ["veh_lic_state_id"], ranking_order("units", "veh_make_id"), n, "make_rank"
    )
    return ranked.select("veh_lic_state_id", "make_rank", "veh_make_id", "units")


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Units per worst damage level read from the two damage-scale texts."""
    rows = units.select(*UNIT, "veh_dmag_scl_1_id", "veh_dmag_scl_2_id").distinct()
    worst = F.greatest(damage_level("veh_dmag_scl_1_id"), damage_level("veh_dmag_scl_2_id"))
    return (
        rows.select(worst.alias("worst_level"), *UNIT)
        .distinct()
        .groupBy("worst_level")
        .agg(_count("units"))
    )


def emergency_responder_units(units: DataFrame) -> DataFrame:
    """Responder units per body style, with crashes of theirs where someone died."""
    responders = (
        units.where(normalize_label("emer_respndr_fl") == "Y")
        .select("veh_body_styl_id", *UNIT)
        .distinct()
        .groupBy("veh_body_styl_id", "crash_id")
        .agg(_count("units"))
    )
    fatal = fatal_crash_ids(units).withColumn("fatal", F.lit(True))
    return (
        responders.join(fatal, "crash_id", "left")
        .groupBy("veh_body_styl_id")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.count_if(F.col("fatal").isNotNull()).alias("fatal_crashes"),
        )
    )


def first_harmful_event_outcomes(units: DataFrame) -> DataFrame:
    """Crashes, units and deaths per normalised first harmful event."""
    rows = units.select(
        *UNIT, normalize_label("first_harm_evt_inv_id").alias("event"), "death_cnt"
    ).distinct()
    per_unit = rows.groupBy("event", *UNIT).agg(F.sum(null_as_zero("death_cnt")).alias("deaths"))
    per_crash = per_unit.groupBy("event", "crash_id").agg(
        _count("units"), F.sum("deaths").alias("deaths")
    )
    return per_crash.groupBy("event").agg(
        _count("crashes"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("deaths").cast("bigint").alias("deaths"),
    )


def unit_count_inconsistencies(units: DataFrame) -> DataFrame:
    """Units whose total injury count differs from incap + nonincap + possible."""
    counts = ["incap_injry_cnt", "nonincap_injry_cnt", "poss_injry_cnt", "tot_injry_cnt"]
    rows = units.select(*UNIT, *counts).where(
        F.col(counts[0]).isNotNull()
        & F.col(counts[1]).isNotNull()
        & F.col(counts[2]).isNotNull()
        & F.col(counts[3]).isNotNull()
    )
    parts = (
        F.col("incap_injry_cnt").cast("bigint")
        + F.col("nonincap_injry_cnt").cast("bigint")
        + F.col("poss_injry_cnt").cast("bigint")
    )
    return (
        rows.select(*UNIT, "tot_injry_cnt", parts.alias("parts_sum"))
        .where(F.col("tot_injry_cnt").cast("bigint") != F.col("parts_sum"))
        .distinct()
    )


# --- person level ------------------------------------------------------------


def person_factor_fatality(persons: DataFrame) -> DataFrame:
    """Persons and killed persons per value of six protective and test columns."""
    cols = list(PERSON_FACTOR_COLUMNS)
    # A person's reports are brought together before they are parted by column,
    # so one row per person is shuffled and held, not one per person and column.
    report = F.struct(F.coalesce(_killed(), F.lit(False)).alias("killed"), *[normalize_label(c).alias(c) for c in cols])
    people = persons.select(*PERSON, report.alias("report")).groupBy(*PERSON).agg(F.collect_set("report").alias("reports"))

    def values(reports: Column) -> Column:
        listed = F.transform(reports, lambda r: F.array(*[
            F.struct(F.lit(c).alias("column_name"), r[c].alias("factor_value")) for c in cols
        ]))
        return F.array_distinct(F.flatten(listed))

    def marked(found: Column, killed: bool) -> Column:
        return F.transform(found, lambda v: F.struct(*[v[c].alias(c) for c in ("column_name", "factor_value")], F.lit(killed).alias("killed")))

    deadly = values(F.filter("reports", lambda r: r["killed"]))
    others = F.array_except(values(F.col("reports")), deadly)
    per_person = people.select(F.inline(F.concat(marked(deadly, True), marked(others, False))))
    return (
        per_person.groupBy("column_name", "factor_value")
        .agg(_count("persons"), F.count_if("killed").alias("killed"))
        .withColumn("killed_share", F.col("killed") / F.col("persons"))
    )


def motorcycle_helmet_fatalities(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Riders of motorcycle units and killed riders per normalised helmet value."""
    motorcycles = (
        units.where(contains_ci("veh_body_styl_id", "MOTORCYCLE")).select(*UNIT).distinct()
    )
    riders = persons.select(*PERSON, "prsn_helmet_id", "prsn_injry_sev_id").join(
        motorcycles, UNIT, "left_semi"
    )
    per_rider = riders.groupBy(normalize_label("prsn_helmet_id").alias("helmet"), *PERSON).agg(
        F.max(F.coalesce(_killed(), F.lit(False))).alias("killed")
    )
    return per_rider.groupBy("helmet").agg(_count("riders"), F.count_if("killed").alias("killed"))


def age_band_severity(persons: DataFrame) -> DataFrame:
    """Persons per ten-year age band (NULL when unknown) and normalised severity."""
    band = (F.floor(age_years("prsn_age") / 10) * 10).cast("int")
    return (
        persons.select(
            band.alias("age_band"), normalize_label("prsn_injry_sev_id").alias("severity"), *PERSON
        )
        .distinct()
        .groupBy("age_band", "severity")
        .agg(_count("persons"))
    )


def death_hour_distribution(persons: DataFrame) -> DataFrame:
    """Persons who died, per hour of the day read from the death-time text."""
    return (
        persons.where(F.col("prsn_death_time").isNotNull())
        .select(clock_hour("prsn_death_time").alias("death_hour"), *PERSON)
        .distinct()
        .groupBy("death_hour")
        .agg(_count("persons"))
    )


def drug_category_outcomes(persons: DataFrame) -> DataFrame:
    """Persons, drug-positive persons and killed persons per normalised drug category."""
    per_person = persons.groupBy(
        normalize_label("drvr_drg_cat_1_id").alias("drug_category"), *PERSON
    ).agg(
        F.max(F.coalesce(normalize_label("prsn_drg_rslt_id") == "POSITIVE", F.lit(False))).alias(
            "positive"
        ),
        F.max(F.coalesce(_killed(), F.lit(False))).alias("killed"),
    )
    return per_person.groupBy("drug_category").agg(
        _count("persons"), F.count_if("positive").alias("positive"), F.count_if("killed").alias("killed")
    )


def unlicensed_driver_makes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per make: units driven by an unlicensed person, and deaths in them."""
    unlicensed = (
        persons.where(normalize_label("drvr_lic_type_id") == "UNLICENSED").select(*UNIT).distinct()
    )
    rows = (
        units.select(*UNIT, "veh_make_id", "death_cnt")
        .distinct()
        .join(shuffled(unlicensed), UNIT, "left_semi")
    )
    per_unit = rows.groupBy("veh_make_id", *UNIT).agg(F.sum(null_as_zero("death_cnt")).alias("deaths"))
    return per_unit.groupBy("veh_make_id").agg(
        _count("units"), F.sum("deaths").cast("bigint").alias("deaths")
    )


def body_style_ethnicity_crosstab(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per body style, one column per main ethnicity plus other."""
    styles = units.select(*UNIT, "veh_body_styl_id").distinct()
    people = persons.select(*PERSON, "prsn_ethnicity_id").distinct()
    pairs = styles.join(shuffled(people), UNIT, "inner").select(
        "veh_body_styl_id", normalize_label("prsn_ethnicity_id").alias("eth")
    )
    known = [F.count_if(F.col("eth") == e).alias(e.lower()) for e in CROSSTAB_ETHNICITIES]
    other = F.count_if(
        F.col("eth").isNull() | ~F.col("eth").isin(list(CROSSTAB_ETHNICITIES))
    ).alias("other")
    return pairs.groupBy("veh_body_styl_id").agg(*known, other, _count("total"))


def alcohol_evidence_agreement(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons by whether their unit names alcohol as a factor and by their alcohol test result."""
    alcohol_units = (
        units.where(
            any_of(
                [contains_ci(c, "ALCOHOL") | contains_ci(c, "DRINKING") for c in FACTOR_COLUMNS]
            )
        )
        .select(*UNIT)
        .distinct()
        .withColumn("_alcohol", F.lit(True))
    )
    people = persons.select(*PERSON, "prsn_alc_rslt_id").distinct()
    return (
        people.join(shuffled(alcohol_units), UNIT, "left")
        .select(
            F.coalesce(F.col("_alcohol"), F.lit(False)).alias("alcohol_factor"),
            normalize_label("prsn_alc_rslt_id").alias("alcohol_result"),
            *PERSON,
        )
        .distinct()
        .groupBy("alcohol_factor", "alcohol_result")
        .agg(_count("persons"))
    )


def speeding_by_licence_state(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons charged with speeding per normalised driver licence state."""
    speeders = charges.where(contains_ci("charge", "SPEED")).select(*PERSON).distinct()
    return (
        persons.select(*PERSON, normalize_label("drvr_lic_state_id").alias("licence_state"))
        .distinct()
        .join(shuffled(speeders), PERSON, "left_semi")
        .groupBy("licence_state")
        .agg(_count("persons"))
    )


# --- licences, charges and property -----------------------------------------


def licence_condition_outcomes(
    endorsements: DataFrame, restrictions: DataFrame, units: DataFrame
) -> DataFrame:
    """Units and fatal units per licence endorsement and restriction as spelled."""
    conditions = endorsements.select(
        F.lit("endorsement").alias("kind"), F.col("drvr_lic_endors_id").alias("condition"), *UNIT
    ).unionByName(
        restrictions.select(
            F.lit("restriction").alias("kind"), F.col("drvr_lic_restric_id").alias("condition"), *UNIT
        )
    )
    fatal = fatal_unit_keys(units).withColumn("_fatal", F.lit(True))
    return (
        conditions.distinct()
        .join(shuffled(fatal), UNIT, "left")
        .groupBy("kind", "condition")
        .agg(_count("units"), F.count_if(F.col("_fatal").isNotNull()).alias("fatal_units"))
    )


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Charges and charged persons per normalised charge text."""
    rows = charges.select(
        normalize_text("charge").alias("charge"), *PERSON, "citation_nbr"
    ).where(F.col("charge").isNotNull() & (F.col("charge") != ""))
    per_person = rows.distinct().groupBy("charge", *PERSON).agg(_count("charges"))
    return per_person.groupBy("charge").agg(
        F.sum("charges").cast("bigint").alias("charges"), _count("persons")
    )


def _property_kinds(damages: DataFrame) -> DataFrame:
    return (
        damages.select(normalize_text("damaged_property").alias("property"), "crash_id")
        .where(F.col("property").isNotNull() & (F.col("property") != ""))
        .distinct()
    )


def property_damage_kinds(damages: DataFrame) -> DataFrame:
    """Crashes per normalised kind of damaged property."""
    return _property_kinds(damages).groupBy("property").agg(_count("crashes"))


def fatal_crash_property(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Kinds of damaged property in crashes where someone died."""
    return (
        _property_kinds(damages)
        .join(fatal_crash_ids(units), "crash_id", "left_semi")
        .groupBy("property")
        .agg(_count("crashes"))
    )


def crash_unit_mix(units: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per combination of unit kinds.

    A crash's mix is the sorted set of its normalised ``unit_desc_id``
    values joined with ' + ' (NULL and empty kinds left out; NULL when none
    remain).  The set per crash is bounded by the number of unit kinds, and
    it is built with partial aggregation, so a bulk crash with thousands of
    units costs no more than any other.
    """
    kinds = units.select(
        "crash_id",
        F.when(normalize_label("unit_desc_id") != "", normalize_label("unit_desc_id")).alias("kind"),
        (F.coalesce(F.col("death_cnt"), F.lit(0)) > 0).alias("fatal"),
    )
    per_crash = kinds.groupBy("crash_id").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.max("fatal").alias("fatal")
    )
    mix = F.when(F.size("kinds") > 0, F.array_join("kinds", " + "))
    return per_crash.groupBy(mix.alias("unit_mix")).agg(
        _count("crashes"), F.count_if("fatal").alias("fatal_crashes")
    )


def seat_restraint_fatality(persons: DataFrame) -> DataFrame:
    """Persons and killed persons per normalised seat position and restraint."""
    per_person = persons.groupBy(
        normalize_label("prsn_occpnt_pos_id").alias("seat_position"),
        normalize_label("prsn_rest_id").alias("restraint"),
        *PERSON,
    ).agg(F.max(F.coalesce(_killed(), F.lit(False))).alias("killed"))
    return (
        per_person.groupBy("seat_position", "restraint")
        .agg(_count("persons"), F.count_if("killed").alias("killed"))
        .withColumn("killed_share", F.col("killed") / F.col("persons"))
    )


def factor_fatality_share(units: DataFrame) -> DataFrame:
    """Per normalised contributing factor: units naming it, fatal units and their share.

    A unit is fatal when one of its rows has death_cnt above 0; it counts for
    a factor named in any of its three factor columns on any row.
    """
    named = units.select(*UNIT, *FACTOR_COLUMNS).unpivot(UNIT, list(FACTOR_COLUMNS), "_column", "factor")
    per_unit = (
        named.select(*UNIT, normalize_label("factor").alias("factor"))
        .where(F.col("factor").isNotNull() & (F.col("factor") != ""))
        .distinct()
    )
    fatal = fatal_unit_keys(units).withColumn("_fatal", F.lit(True))
    return (
        per_unit.join(shuffled(fatal), UNIT, "left")
        .groupBy("factor")
        .agg(_count("units"), F.count_if(F.col("_fatal").isNotNull()).alias("fatal_units"))
        .withColumn("fatal_share", F.col("fatal_units") / F.col("units"))
    )


def charge_outcome_by_severity(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Persons, charged persons and the charged share per normalised injury severity.

    A person is charged when the charges table holds a row with the person's
    key (whatever the charge text).  A person whose rows carry several
    severities counts once under each.  The charged keys are reduced to one
    row per person before the join, so a person with many charges, or a
    crash with many charged persons, adds no rows to the join.
    """
    severity = normalize_label("prsn_injry_sev_id").alias("injury_severity")
    per_person = persons.select(severity, *PERSON).distinct()
    charged = charges.select(*PERSON).distinct().withColumn("_charged", F.lit(True))
    return (
        per_person.join(shuffled(charged), PERSON, "left")
        .groupBy("injury_severity")
        .agg(_count("persons"), F.count_if(F.col("_charged").isNotNull()).alias("charged_persons"))
        .withColumn("charged_share", F.col("charged_persons") / F.col("persons"))
    )


def restraint_use_by_age_band(persons: DataFrame) -> DataFrame:
    """Per ten-year age band (NULL when unknown) and normalised restraint: persons,
    killed persons, the killed share and the share of the band's persons.

    A person counts once under each restraint named on their rows in a band,
    and is killed in that band when any of their rows in it says KILLED.  Each person is
    first reduced to one row per band holding the set of restraints seen, so
    repeated rows and repeated keys collapse before the counts.  Every person
    also adds one whole-band marker, so the band totals come out of the same
    aggregate (a person with two restraints is still one person of the band)
    and the persons table is scanned and shuffled once.
    """
    band = (F.floor(age_years("prsn_age") / 10) * 10).cast("int").alias("age_band")
    seen = F.struct(
        normalize_label("prsn_rest_id").alias("restraint"), F.lit(False).alias("whole_band")
    )
    per_person = (
        persons.select(
            band, *PERSON, seen.alias("_seen"), F.coalesce(_killed(), F.lit(False)).alias("_killed")
        )
        .groupBy("age_band", *PERSON)
        .agg(F.collect_set("_seen").alias("_seen"), F.max("_killed").alias("killed"))
    )
    marker = F.array(F.struct(F.lit(None).cast("string").alias("restraint"), F.lit(True).alias("whole_band")))
    counts = (
        per_person.select("age_band", F.explode(F.concat("_seen", marker)).alias("_r"), "killed")
        .groupBy("age_band", F.col("_r.restraint").alias("restraint"), F.col("_r.whole_band").alias("_whole"))
        .agg(_count("persons"), F.count_if("killed").alias("killed"))
    )
    band_persons = F.max(F.when(F.col("_whole"), F.col("persons"))).over(Window.partitionBy("age_band"))
    return counts.withColumn("_band_persons", band_persons).where(~F.col("_whole")).select(
        "age_band",
        "restraint",
        "persons",
        "killed",
        (F.col("killed") / F.col("persons")).alias("killed_share"),
        (F.col("persons") / F.col("_band_persons")).alias("band_share"),
    )


def charges_filed_together(charges: DataFrame) -> DataFrame:
    """Pairs of charges filed against one person, and how much more often than chance they meet.

    Persons with the same set of charges are counted together before pairs are
    made, so the work follows the number of different sets.
    """
    sets = (
        charges.select(*PERSON, normalize_text("charge").alias("charge"))
        .where("charge <> ''")
        .groupBy(*PERSON)
        .agg(F.array_sort(F.collect_set("charge")).alias("charges"))
        .groupBy("charges")
        .agg(_count("persons"))
    )
    # Each charge is also paired with itself, which counts the persons who have it.
    pairs = (
        sets.select("charges", "persons", F.posexplode("charges").alias("place", "charge_a"))
        .select("persons", "charge_a", F.explode(F.slice("charges", F.col("place") + 1, F.size("charges"))).alias("charge_b"))
        .groupBy("charge_a", "charge_b")
        .agg(F.sum("persons").alias("persons"))
    )
    single = pairs.where("charge_a = charge_b")
    with_a = single.select("charge_a", F.col("persons").cast("double").alias("with_a"))
    with_b = single.select("charge_b", F.col("persons").cast("double").alias("with_b"))
    everyone = sets.agg(F.sum("persons")).scalar()
    lift = F.col("persons").cast("double") * everyone / (F.col("with_a") * F.col("with_b"))
    return (
        pairs.where("charge_a < charge_b").join(with_a, "charge_a").join(with_b, "charge_b")
        .select("charge_a", "charge_b", "persons", lift.alias("lift"))
    )
