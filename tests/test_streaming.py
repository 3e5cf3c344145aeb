"""Streaming jobs: batches arrive as files, the job stops and restarts mid-stream."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from builders import table, unit, units
from duckdb_compare import assert_same_rows, duckdb_result
from pyspark.sql import functions as F

from crashframe import jobs
from crashframe.streaming import pipelines, reference_sql
from crashframe.sources.tables import read_table


def _split_into_files(df, folder, parts=4):
    """Writes ``df`` as ``parts`` separate arrivals, rows of one crash spread over several."""
    staged = df.withColumn("_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    for p in range(parts):
        staged.where(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(
            os.path.join(folder, f"arrival={p}")
        )
    return [os.path.join(folder, f"arrival={p}") for p in range(parts)]


def _arrive(spark, staged, inbox, upto):
    """Copies staged arrivals up to ``upto`` into the inbox; earlier ones stay untouched."""
    for i, src in enumerate(staged[:upto]):
        target = os.path.join(inbox, f"batch{i}")
        if not os.path.exists(target):
            spark.read.parquet(src).write.parquet(target)


def test_units_ingest_survives_restart_and_late_repeats(spark, sf0001, scratch):
    units = read_table(spark, sf0001, "units")
    staged = _split_into_files(units, os.path.join(scratch, "staged"))
    inbox = os.path.join(scratch, "inbox")
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _arrive(spark, staged, inbox, 2)
    pipelines.ingest_units(spark, f"{inbox}/*", table, ck, max_files_per_trigger=1).awaitTermination()
    partial = spark.read.parquet(table).count()
    assert 0 < partial
    _arrive(spark, staged, inbox, 4)
    # A late copy of rows already ingested arrives as well.
    units.limit(50).write.parquet(os.path.join(inbox, "late"))
    pipelines.ingest_units(spark, f"{inbox}/*", table, ck, max_files_per_trigger=1).awaitTermination()
    final = spark.read.parquet(table)
    assert_same_rows(final.toPandas(), duckdb_result(reference_sql("units_stream_ingest"), sf0001))


def test_charges_quarantine_keeps_repeats_and_clean_table_distinct(spark, sf0001, scratch):
    charges = read_table(spark, sf0001, "charges")
    staged = _split_into_files(charges, os.path.join(scratch, "staged"), parts=3)
    inbox = os.path.join(scratch, "inbox")
    table, quarantine, ck = (os.path.join(scratch, p) for p in ("t", "q", "ck"))
    _arrive(spark, staged, inbox, 1)
    for q in pipelines.ingest_charges(spark, f"{inbox}/*", table, quarantine, ck):
        q.awaitTermination()
    _arrive(spark, staged, inbox, 3)
    for q in pipelines.ingest_charges(spark, f"{inbox}/*", table, quarantine, ck):
        q.awaitTermination()
    assert_same_rows(
        spark.read.parquet(table).toPandas(), duckdb_result(reference_sql("charges_stream_quarantine"), sf0001)
    )
    unusable = charges.where(F.col("charge").isNull() | (F.trim(F.regexp_replace("charge", r"\s", " ")) == ""))
    assert spark.read.parquet(quarantine).count() == unusable.count()


def test_running_make_totals_add_nothing_for_repeats(spark, sf0001, scratch):
    units = read_table(spark, sf0001, "units")
    staged = _split_into_files(units, os.path.join(scratch, "staged"), parts=3)
    inbox = os.path.join(scratch, "inbox")
    result, ck = os.path.join(scratch, "r"), os.path.join(scratch, "ck")
    _arrive(spark, staged, inbox, 3)
    units.write.parquet(os.path.join(inbox, "again"))
    pipelines.make_casualties(spark, f"{inbox}/*", result, ck, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(
        spark.read.parquet(result).toPandas(), duckdb_result(reference_sql("make_casualties_stream"), sf0001)
    )


def test_alcohol_zip_stream_matches_batch(spark, sf0001, scratch):
    units = read_table(spark, sf0001, "units")
    persons = read_table(spark, sf0001, "persons")
    staged = _split_into_files(units, os.path.join(scratch, "staged"), parts=2)
    inbox = os.path.join(scratch, "inbox")
    result, ck = os.path.join(scratch, "r"), os.path.join(scratch, "ck")
    _arrive(spark, staged, inbox, 1)
    pipelines.alcohol_zips(spark, f"{inbox}/*", persons, result, ck).awaitTermination()
    _arrive(spark, staged, inbox, 2)
    pipelines.alcohol_zips(spark, f"{inbox}/*", persons, result, ck).awaitTermination()
    assert_same_rows(
        spark.read.parquet(result).toPandas(), duckdb_result(reference_sql("alcohol_zip_stream"), sf0001)
    )


def test_rows_differing_in_null_against_empty_text_are_both_kept(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    rows = [unit(1, 1, veh_make_id=None), unit(1, 1, veh_make_id=""), unit(1, 1, veh_make_id="")]
    units(spark, rows).write.parquet(inbox)
    table = os.path.join(scratch, "table")
    pipelines.ingest_units(spark, inbox, table, os.path.join(scratch, "ck")).awaitTermination()
    assert sorted(str(r.veh_make_id) for r in spark.read.parquet(table).collect()) == ["", "None"]


def test_job_started_again_in_its_folder_goes_on(spark, sf0001, scratch):
    folder = os.path.join(scratch, "job")
    first = jobs.units_stream_ingest(spark, sf0001, folder).count()
    assert jobs.units_stream_ingest(spark, sf0001, folder).count() == first > 0


def test_county_days_keep_one_state_row_per_crash_and_add_only_new_windows(spark, scratch):
    inbox, result, ck = (os.path.join(scratch, p) for p in ("inbox", "result", "ck"))
    noon = datetime(2020, 1, 1, 12, 30)
    seen = set()
    for hours in ([0, 2], [1, 2, 30], [], [-5, 0]):
        rows = [{"crash_id": c, "crash_time": noon + timedelta(hours=h), "cnty_id": "Travis"} for h in hours for c in range(40)]
        table(spark, "crashes", rows).write.mode("append").parquet(inbox)
        query = pipelines.county_days(spark, inbox, result, ck)
        query.awaitTermination()
        seen |= {noon.replace(minute=0) + timedelta(hours=h - back) for h in hours for back in range(24)}
        assert {(r.window_start, r.crashes) for r in spark.read.parquet(result).collect()} == {(w, 40) for w in seen}
    # 40 crashes, and their 5 different hours each.
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) == 40 + 40 * 5
