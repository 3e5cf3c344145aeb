"""Runnable jobs: each takes a session and a folder of crash tables.

Every function here reads the tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns the lazy result DataFrame of one
analysis or report.  They are the entry points a scheduler or notebook
calls; the logic lives in :mod:`crashframe.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashframe.plans import (
    analyses,
    approximate,
    clusters,
    counties,
    factors,
    insights,
    linkage,
    matching,
    occurrence,
    profiling,
    publication,
    records,
    risk,
    summary,
    typed,
    vehicles,
    views,
    warehouse,
)
from crashframe.schema import CHARGES, STORED_SCHEMAS, UNITS
from crashframe.session import new_work_dir, stored
from crashframe.sources.csv import read_csv_typed, write_csv
from crashframe.sources.sinks import output_format, read_result, write_result
from crashframe.sources.tables import read_table, read_tables, stream_source
from crashframe.streaming import pipelines


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- the ten analyses -------------------------------------------------------


def male_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes in which more than two males were killed."""
    return analyses.male_fatality_crashes(_t(spark, tables_dir, "persons"))


def two_wheeler_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose body style is a motorcycle of any kind."""
    return analyses.two_wheeler_units(_t(spark, tables_dir, "units"))


def top_makes_fatal_no_airbag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five car makes with most killed drivers whose airbag did not deploy."""
    return analyses.top_makes_fatal_no_airbag(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "persons")
    )


def licensed_hit_and_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-and-run units paired with their licensed driver."""
    return analyses.licensed_hit_and_run(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "persons")
    )


def top_state_no_female(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence state with most crashes in which no female took part."""
    return analyses.top_state_no_female(_t(spark, tables_dir, "persons"))


def makes_by_casualty_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths."""
    return analyses.makes_by_casualty_rank(_t(spark, tables_dir, "units"))


def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent ethnicity of the person in each body style."""
    return analyses.top_ethnicity_by_body_style(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "persons")
    )


def top_alcohol_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five driver ZIPs with most alcohol-related crashes."""
    return analyses.top_alcohol_zips(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "persons")
    )


def insured_severe_no_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes with an insured, badly damaged unit and a 'NONE' property row."""
    return analyses.insured_severe_no_property(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "damages")
    )


def top_speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five makes with most speeding charges within common colours and states."""
    t = read_tables(spark, tables_dir, ("units", "persons", "charges"))
    return analyses.top_speeding_makes(t["units"], t["persons"], t["charges"])


# --- profiling ---------------------------------------------------------------


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: total rows, distinct rows and exact duplicate rows."""
    return profiling.duplicate_audit_report(read_tables(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of every table holding NULLs."""
    return profiling.null_profile_report(read_tables(spark, tables_dir))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per charges column, distinct rows holding NULL or ''."""
    return profiling.missing_profile(_t(spark, tables_dir, "charges"))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of every label and flag column of units and persons."""
    return profiling.value_domains_report(read_tables(spark, tables_dir, ("units", "persons")))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of every column of every table, NULL counted as one."""
    return profiling.column_cardinality_report(read_tables(spark, tables_dir))


def type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's type and how many of its values look like whole numbers."""
    return profiling.type_audit_report(read_tables(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per table with duplicates, grain violations and NULL-holding columns."""
    return profiling.quality_report(read_tables(spark, tables_dir))


def charge_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges filed more than twice for one person and charge text."""
    return profiling.charge_repeats(_t(spark, tables_dir, "charges"))


def charge_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct charges rows behind charges filed more than twice."""
    return profiling.charge_repeat_rows(_t(spark, tables_dir, "charges"))


def charges_filed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of charges filed against one person, with their lift over chance."""
    return insights.charges_filed_together(_t(spark, tables_dir, "charges"))


def crash_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, fatal and alcohol-related ones, per weekday and hour."""
    return occurrence.crash_week_profile(_t(spark, tables_dir, "crashes"), _t(spark, tables_dir, "units"))


def crash_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells with their crashes and hot-spot score."""
    return occurrence.crash_hotspots(_t(spark, tables_dir, "crashes"))


def secondary_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes soon after and close to an earlier one."""
    return occurrence.secondary_crashes(_t(spark, tables_dir, "crashes"))


def responder_delay_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and mean hours to death by crash hour and presence of responders."""
    return occurrence.responder_delay_hours(_t(spark, tables_dir, "crashes"), _t(spark, tables_dir, "persons"), _t(spark, tables_dir, "units"))


def charge_fanout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All charges rows of crashes that name more than two charged units or person numbers."""
    return profiling.charge_fanout_rows(_t(spark, tables_dir, "charges"))


def damage_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes with more than three property-damage rows."""
    return profiling.damage_repeats(_t(spark, tables_dir, "damages"))


def endorsement_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with more than three endorsement rows."""
    return profiling.endorsement_repeats(_t(spark, tables_dir, "endorsements"))


def charged_units_per_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes whose charges name more than two distinct units."""
    return profiling.charged_units_per_crash(_t(spark, tables_dir, "charges"))


def charged_persons_per_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes whose charges name more than two distinct person numbers."""
    return profiling.charged_persons_per_crash(_t(spark, tables_dir, "charges"))


def charges_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons charged with more than one distinct charge text."""
    return profiling.charges_per_person(_t(spark, tables_dir, "charges"))


def restrictions_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with more than one distinct licence restriction."""
    return profiling.restrictions_per_unit(_t(spark, tables_dir, "restrictions"))


def persons_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with more than one person number."""
    return profiling.persons_per_unit(_t(spark, tables_dir, "persons"))


def unit_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit keys on more than one distinct units row."""
    return profiling.unit_grain_check(_t(spark, tables_dir, "units"))


def unit_grain_ignoring_damage_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit keys repeated once the damage-area columns are ignored."""
    return profiling.unit_grain_ignoring_damage_areas(_t(spark, tables_dir, "units"))


# --- safety reports ----------------------------------------------------------


def crash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crash with its counts from every table."""
    t = read_tables(spark, tables_dir)
    return insights.crash_summary(
        t["units"], t["persons"], t["charges"], t["damages"], t["endorsements"], t["restrictions"]
    )


def units_per_crash_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crashes involve one, two, three or more units."""
    return insights.units_per_crash_histogram(_t(spark, tables_dir, "units"))


def oversized_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes with implausibly many units."""
    return insights.oversized_crashes(_t(spark, tables_dir, "units"))


def crash_severity_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crash's most severe outcome."""
    return insights.crash_severity_levels(_t(spark, tables_dir, "units"))


def make_casualty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: units, crashes, injuries and deaths."""
    return insights.make_casualty_profile(_t(spark, tables_dir, "units"))


def contributing_factor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units naming each contributing factor."""
    return insights.contributing_factor_counts(_t(spark, tables_dir, "units"))


def hit_and_run_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of units fleeing the scene per body style."""
    return insights.hit_and_run_by_body_style(_t(spark, tables_dir, "units"))


def repeat_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, by VIN, found in more than one crash."""
    return insights.repeat_vehicles(_t(spark, tables_dir, "units"))


def model_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and deaths per model year."""
    return insights.model_year_profile(_t(spark, tables_dir, "units"))


def state_make_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and deaths per plate state and make with subtotals."""
    return insights.state_make_rollup(_t(spark, tables_dir, "units"))


def top_makes_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three makes with most units in each plate state."""
    return insights.top_makes_per_state(_t(spark, tables_dir, "units"))


def damage_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per worst damage level."""
    return insights.damage_level_distribution(_t(spark, tables_dir, "units"))


def emergency_responder_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency-responder units per body style, with fatal crashes."""
    return insights.emergency_responder_units(_t(spark, tables_dir, "units"))


def first_harmful_event_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, units and deaths per first harmful event."""
    return insights.first_harmful_event_outcomes(_t(spark, tables_dir, "units"))


def unit_count_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose injury total differs from its parts."""
    return insights.unit_count_inconsistencies(_t(spark, tables_dir, "units"))


def person_factor_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and deaths by protective and test attributes."""
    return insights.person_factor_fatality(_t(spark, tables_dir, "persons"))


def motorcycle_helmet_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motorcycle riders and deaths by helmet use."""
    t = read_tables(spark, tables_dir, ("units", "persons"))
    return insights.motorcycle_helmet_fatalities(t["units"], t["persons"])


def age_band_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons by ten-year age band and injury severity."""
    return insights.age_band_severity(_t(spark, tables_dir, "persons"))


def death_hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who died, by hour of death."""
    return insights.death_hour_distribution(_t(spark, tables_dir, "persons"))


def drug_category_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, drug-positive persons and deaths per drug category."""
    return insights.drug_category_outcomes(_t(spark, tables_dir, "persons"))


def unlicensed_driver_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make, units driven by an unlicensed person."""
    t = read_tables(spark, tables_dir, ("units", "persons"))
    return insights.unlicensed_driver_makes(t["units"], t["persons"])


def body_style_ethnicity_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-person pairs by body style and ethnicity."""
    t = read_tables(spark, tables_dir, ("units", "persons"))
    return insights.body_style_ethnicity_crosstab(t["units"], t["persons"])


def alcohol_evidence_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of unit alcohol factors and person alcohol tests."""
    t = read_tables(spark, tables_dir, ("units", "persons"))
    return insights.alcohol_evidence_agreement(t["units"], t["persons"])


def speeding_by_licence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons charged with speeding per licence state."""
    t = read_tables(spark, tables_dir, ("charges", "persons"))
    return insights.speeding_by_licence_state(t["charges"], t["persons"])


def licence_condition_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and fatal units per licence endorsement and restriction."""
    t = read_tables(spark, tables_dir, ("endorsements", "restrictions", "units"))
    return insights.licence_condition_outcomes(t["endorsements"], t["restrictions"], t["units"])


def charge_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges and charged persons per charge text."""
    return insights.charge_text_counts(_t(spark, tables_dir, "charges"))


def property_damage_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per kind of damaged property."""
    return insights.property_damage_kinds(_t(spark, tables_dir, "damages"))


def fatal_crash_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of damaged property in fatal crashes."""
    t = read_tables(spark, tables_dir, ("units", "damages"))
    return insights.fatal_crash_property(t["units"], t["damages"])


# --- summary, integrity and approximate reports ------------------------------


def answer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline answers of the ten analyses as one long table."""
    t = read_tables(spark, tables_dir, ("units", "persons", "charges", "damages"))
    return summary.answer_summary(t["units"], t["persons"], t["charges"], t["damages"])


def orphan_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose parent record is missing, per child table.

    The orphan rows of each child table are written aside for review below
    the checkpoint folder; the report counts what was written.
    """
    tables = read_tables(spark, tables_dir)
    review = new_work_dir(spark, "orphan-rows")
    written = {}
    for child, orphans in profiling.orphan_rows(tables).items():
        orphans.write.mode("overwrite").parquet(f"{review}/{child}")
        written[child] = spark.read.parquet(f"{review}/{child}")
    return profiling.orphan_rows_report(tables, written)


def approx_crashes_per_licence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct crashes per driver licence state."""
    return approximate.approx_crashes_per_licence_state(_t(spark, tables_dir, "persons"))


def approx_distinct_vins_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct VINs per plate state."""
    return approximate.approx_distinct_vins_per_state(_t(spark, tables_dir, "units"))


def approx_top_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge texts holding a large share of all charges."""
    return approximate.approx_top_charges(_t(spark, tables_dir, "charges"))


def approx_age_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per injury severity."""
    return approximate.approx_age_quartiles(_t(spark, tables_dir, "persons"))


# --- typed tables, linkage and risk -------------------------------------------


def units_typed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed units table, written with its quarantine; returns the written table."""
    units = _t(spark, tables_dir, "units")
    paths = typed.store_typed(
        typed.typed_units(units), typed.units_quarantine(units), folder or new_work_dir(spark, "units-typed")
    )
    return spark.read.parquet(paths["table"])


def persons_typed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed persons table, written with its quarantine; returns the written table."""
    persons = _t(spark, tables_dir, "persons")
    paths = typed.store_typed(
        typed.typed_persons(persons), typed.persons_quarantine(persons), folder or new_work_dir(spark, "persons-typed")
    )
    return spark.read.parquet(paths["table"])


def vehicle_linked_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of crashes linked through shared vehicles."""
    return linkage.vehicle_linked_crashes(_t(spark, tables_dir, "units"))


def fatality_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of death of persons in odd crash ids, learnt from even crash ids."""
    t = read_tables(spark, tables_dir, ("persons", "units"))
    return risk.fatality_risk_scores(t["persons"], t["units"])


# --- streaming ----------------------------------------------------------------
# Each job keeps its table and its progress in ``folder``.  Started again with the
# same folder it goes on where it stopped; without one it begins anew.


def units_stream_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams units into a de-duplicated table; returns the table once caught up."""
    work = folder or new_work_dir(spark, "units-stream")
    source = stream_source(spark, tables_dir, "units")
    pipelines.ingest_units(spark, source, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(UNITS).parquet(f"{work}/table")


def charges_stream_quarantine(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams charges into a clean table and a quarantine; returns the clean table."""
    work = folder or new_work_dir(spark, "charges-stream")
    source = stream_source(spark, tables_dir, "charges")
    for query in pipelines.ingest_charges(
        spark, source, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    ):
        query.awaitTermination()
    return spark.read.schema(CHARGES).parquet(f"{work}/table")


def make_casualties_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running injuries and deaths per make over streamed units."""
    work = folder or new_work_dir(spark, "make-casualties-stream")
    source = stream_source(spark, tables_dir, "units")
    pipelines.make_casualties(spark, source, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/result")


def alcohol_zip_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running alcohol-related crashes per driver ZIP over streamed units."""
    work = folder or new_work_dir(spark, "alcohol-zip-stream")
    source = stream_source(spark, tables_dir, "units")
    persons = _t(spark, tables_dir, "persons")
    pipelines.alcohol_zips(spark, source, persons, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/result")


def county_day_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running crashes per county in any 24 hours over streamed crashes, to notice surges."""
    work = folder or new_work_dir(spark, "county-day-stream")
    source = stream_source(spark, tables_dir, "crashes")
    pipelines.county_days(spark, source, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/result")


def located_units_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Time and place of each unit's crash, while units and crashes both stream in."""
    work = folder or new_work_dir(spark, "located-units-stream")
    sources = [stream_source(spark, tables_dir, name) for name in ("units", "crashes")]
    pipelines.locate_units(spark, *sources, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/table")


# --- sinks and views ------------------------------------------------------------


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes two_wheeler_units as headed CSV and returns the rows read back."""
    target = new_work_dir(spark, "csv-sink")
    result = analyses.two_wheeler_units(_t(spark, tables_dir, "units"))
    write_csv(result, target)
    return read_csv_typed(spark, target, result.schema)


def format_sink(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    """Writes top_ethnicity_by_body_style in the configured format and reads it back."""
    fmt = output_format(fmt)
    target = new_work_dir(spark, "format-sink")
    result = analyses.top_ethnicity_by_body_style(
        _t(spark, tables_dir, "units"), _t(spark, tables_dir, "persons")
    )
    write_result(result, target, fmt)
    return read_result(spark, target, fmt, result.schema)


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the tables and the ten results as views and queries them in SQL."""
    tables = read_tables(spark, tables_dir)
    views.register_views(spark, tables)
    return spark.sql(views.VIEW_ROW_COUNTS_SQL)


def crash_unit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes and fatal crashes per combination of unit kinds."""
    return insights.crash_unit_mix(_t(spark, tables_dir, "units"))


def seat_restraint_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and killed persons per seat position and restraint."""
    return insights.seat_restraint_fatality(_t(spark, tables_dir, "persons"))


def factor_fatality_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, fatal units and fatal share per contributing factor."""
    return insights.factor_fatality_share(_t(spark, tables_dir, "units"))


def charge_outcome_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, charged persons and charged share per injury severity."""
    return insights.charge_outcome_by_severity(
        _t(spark, tables_dir, "persons"), _t(spark, tables_dir, "charges")
    )


def restraint_use_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, killed share and share of the band per age band and restraint."""
    return insights.restraint_use_by_age_band(_t(spark, tables_dir, "persons"))


def vehicles_any_period(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated different vehicles in crashes over 28 days, from sketches stored per day."""
    work = folder or new_work_dir(spark, "daily-vehicles")
    vehicles.store_daily_vehicles(_t(spark, tables_dir, "units"), _t(spark, tables_dir, "crashes"), work)
    return vehicles.vehicles_per_period(spark, work)


def fatal_factor_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of circumstances that often meet in a death, with how deadly each is."""
    return factors.fatal_factor_combinations(_t(spark, tables_dir, "persons"), _t(spark, tables_dir, "units"))


def belt_effect_matches(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Belted drivers matched with comparable unbelted ones; their shares of deaths are stored as a report."""
    work = folder or new_work_dir(spark, "belt-effect")
    matching.belt_effect_matches(_t(spark, tables_dir, "persons"), _t(spark, tables_dir, "units")).write.parquet(f"{work}/matches")
    matches = spark.read.parquet(f"{work}/matches")
    matching.matched_death_shares(matches).write.parquet(f"{work}/report")
    return matches


def crash_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident black spots of any shape, with the crashes that belong to each."""
    return clusters.crash_clusters(_t(spark, tables_dir, "crashes"))


def county_from_nearest_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties of crashes reported without one, from the nearest crash whose county is known."""
    return counties.county_from_nearest_crash(_t(spark, tables_dir, "crashes"))


def unit_master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per unit, with the damage areas of all its reports and the columns in which they disagree."""
    return records.unit_master_records(_t(spark, tables_dir, "units"))


def persons_public_extract(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Persons data fit for publication; how many persons are left out is stored as a report."""
    work = folder or new_work_dir(spark, "public-extract")
    groups = stored(publication.person_groups(_t(spark, tables_dir, "persons")), "person-groups")
    publication.public_groups(groups).write.mode("overwrite").parquet(f"{work}/groups")
    public = spark.read.parquet(f"{work}/groups")
    publication.left_out(public).write.mode("overwrite").parquet(f"{work}/report")
    return publication.public_rows(public)


def crash_warehouse_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Turns a raw delivery into clean stored tables; returns what became of each table's rows."""
    work = folder or new_work_dir(spark, "warehouse")
    tables = read_tables(spark, tables_dir, STORED_SCHEMAS)
    warehouse.refresh_warehouse(tables, work)
    return warehouse.refresh_report(spark, tables, work)
