"""Plan shape, laziness, the headline summary and invariance to row order and repeats."""

from __future__ import annotations

import pytest
from duckdb_compare import assert_same_rows, duckdb_result
from pyspark.sql import functions as F

from crashframe import jobs
from crashframe.plans import analyses, reference_sql
from crashframe.plans.batch import ANALYSES
from crashframe.sources.tables import read_tables

LAZY_JOBS = [
    "male_fatality_crashes", "two_wheeler_units", "top_makes_fatal_no_airbag", "licensed_hit_and_run",
    "top_state_no_female", "makes_by_casualty_rank", "top_ethnicity_by_body_style", "top_alcohol_zips",
    "insured_severe_no_property", "top_speeding_makes", "crash_summary", "quality_report",
    "column_cardinality", "state_make_rollup", "person_factor_fatality", "answer_summary",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_building_an_analysis_runs_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    tables = read_tables(spark, sf0001)
    before = set(tracker.getJobIdsForGroup())
    built = [build(tables) for build in ANALYSES.values()]
    assert set(tracker.getJobIdsForGroup()) == before
    assert len(built) == 10


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical_plan(jobs.licensed_hit_and_run(spark, sf0001))
    assert "PushedFilters: [IsNotNull(veh_hnr_fl), EqualTo(veh_hnr_fl,Y)" in plan
    assert "ReadSchema: struct<crash_id:bigint,unit_nbr:int,veh_hnr_fl:string>" in plan


def test_answer_summary_agrees_with_the_analyses(spark, sf001):
    got = {(r.analysis, r.answer_rank): (r.answer_value, r.answer_detail) for r in jobs.answer_summary(spark, sf001).collect()}
    for name in ("male_fatality_crashes", "two_wheeler_units", "licensed_hit_and_run", "insured_severe_no_property"):
        assert got[(name, 1)] == (str(len(duckdb_result(reference_sql(name), sf001))), None)
    for name, label in (("top_makes_fatal_no_airbag", "veh_make_id"), ("top_state_no_female", "drvr_lic_state_id"),
                        ("makes_by_casualty_rank", "veh_make_id"), ("top_alcohol_zips", "drvr_zip"),
                        ("top_speeding_makes", "veh_make_id")):
        expected = duckdb_result(reference_sql(name), sf001)[label].tolist()
        assert [got[(name, i + 1)][0] for i in range(len(expected))] == [None if v is None else str(v) for v in expected]
    styles = duckdb_result(reference_sql("top_ethnicity_by_body_style"), sf001).sort_values("veh_body_styl_id")
    assert [got[("top_ethnicity_by_body_style", i + 1)] for i in range(len(styles))] == list(
        zip(styles.veh_body_styl_id, styles.prsn_ethnicity_id)
    )


def test_answers_ignore_repeated_and_reordered_rows(spark, sf0001):
    tables = read_tables(spark, sf0001)
    doubled = {
        name: df.unionByName(df.sample(fraction=0.3, seed=7)).repartition(5, F.rand(3))
        for name, df in tables.items()
    }
    for name, build in ANALYSES.items():
        assert_same_rows(build(doubled).toPandas(), build(tables).toPandas())


def test_ranked_variants_keep_their_order(spark, sf001):
    t = read_tables(spark, sf001, ("units", "persons"))
    ranked = analyses.ranked_top_alcohol_zips(t["units"], t["persons"]).orderBy("answer_rank").toPandas()
    plain = analyses.top_alcohol_zips(t["units"], t["persons"]).toPandas()
    assert ranked["drvr_zip"].tolist() == plain["drvr_zip"].tolist()
    assert ranked["answer_rank"].tolist() == list(range(1, len(plain) + 1))


def test_rankings_use_bounded_operators(spark, sf0001):
    top = physical_plan(jobs.top_alcohol_zips(spark, sf0001))
    assert "TakeOrderedAndProject(limit=5" in top
    per_group = jobs.top_makes_per_state(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in per_group


def test_only_bounded_lists_are_broadcast_by_hint(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(jobs.top_speeding_makes(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastExchange") == 2
    assert plan.count("TakeOrderedAndProject(limit=10") == 1 and plan.count("TakeOrderedAndProject(limit=25") == 1


def test_bucketed_storage_removes_unit_key_shuffles(spark, sf0001, scratch):
    from crashframe.sources.tables import read_catalog_tables, save_bucketed_tables

    tables = read_tables(spark, sf0001, ("units", "persons"))
    names = save_bucketed_tables(tables, scratch, buckets=8, prefix="bucketed_test_")
    bucketed = read_catalog_tables(spark, names)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = physical_plan(analyses.licensed_hit_and_run(tables["units"], tables["persons"]))
        stored = physical_plan(analyses.licensed_hit_and_run(bucketed["units"], bucketed["persons"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert stored.count("Exchange") < plain.count("Exchange")
    assert "Exchange" not in stored
    assert_same_rows(
        analyses.licensed_hit_and_run(bucketed["units"], bucketed["persons"]).toPandas(),
        analyses.licensed_hit_and_run(tables["units"], tables["persons"]).toPandas(),
    )


def test_age_band_restraint_report_scans_and_shuffles_persons_once(spark, sf0001):
    plan = physical_plan(jobs.restraint_use_by_age_band(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("ObjectHashAggregate") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
