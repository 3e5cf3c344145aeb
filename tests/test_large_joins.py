"""Joins whose sides grow with the data are dealt out by key, whatever size Spark expects of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe import jobs
from crashframe.plans import profiling, vehicles
from crashframe.plans.batch import ANALYSES
from crashframe.sources.tables import read_table, read_tables


def broadcasts(df: DataFrame) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin")


def test_speeding_makes_broadcast_only_the_frequent_values(spark, sf0001):
    assert broadcasts(jobs.top_speeding_makes(spark, sf0001)) == 2


def test_analyses_broadcast_no_growing_side(spark, sf0001):
    # The lists of frequent colours and plate states are sent to all tasks.
    assert broadcasts(jobs.answer_summary(spark, sf0001)) == 2


def test_misread_vins_broadcast_no_deletions(spark, sf0001):
    vins = vehicles.known_vins(read_table(spark, sf0001, "units"))
    readings = read_table(spark, sf0001, "units").select("crash_id", "unit_nbr", F.upper("vin").alias("reading"))
    assert broadcasts(vehicles.misread_vins(readings, vins)) == 0


def test_orphan_rows_broadcast_no_parent_keys(spark, sf0001):
    orphans = profiling.orphan_rows(read_tables(spark, sf0001))
    assert [broadcasts(rows) for rows in orphans.values()] == [0] * len(orphans)


def test_batch_results_broadcast_no_growing_side(spark, sf0001):
    tables = read_tables(spark, sf0001)
    found = {name: broadcasts(build(tables)) for name, build in ANALYSES.items()}
    assert {name: n for name, n in found.items() if n} == {"top_speeding_makes": 2}


def test_views_broadcast_no_growing_side(spark, sf0001):
    assert broadcasts(jobs.sql_over_views(spark, sf0001)) == 2
