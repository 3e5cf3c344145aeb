"""Structured Streaming jobs over crash rows arriving as Parquet files.

Every job keeps its progress in a checkpoint folder: stopping it at any
point and starting it again with the same folders resumes after the last
committed batch.  Built-in file sinks commit each batch exactly once through
their metadata log; running aggregates are rewritten whole after every batch
(the result is one row per make or ZIP), which makes a replayed batch
harmless.

De-duplication state is kept without a watermark because rows may arrive
however late; with the RocksDB state store provider (see
:data:`crashframe.session.RECOMMENDED_CONF`) that state lives on executor
disks and is spread over the shuffle partitions by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashframe.functions.expressions import any_of, contains_ci, normalize_label, null_as_zero, trim_space
from crashframe.schema import CHARGES, CRASHES, UNIT_KEY, UNITS

#: Upper bound on new files per micro-batch, so a large backlog is worked
#: off in several bounded batches (also under an available-now trigger).
MAX_FILES_PER_TRIGGER = 1000

#: Unit numbers of a crash that meet its time and place in one task.  Only bulk crashes have more.
UNITS_TOGETHER = 1024


def read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Rows of Parquet files arriving under ``source``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _rewrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once; the state keeps a 256-bit hash of a row, not the row.

    NULL fields are absent from the JSON text that is hashed, so NULL and '' differ.
    """
    hashed = rows.withColumn("_row_hash", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)))
    return hashed.dropDuplicates(["_row_hash"]).drop("_row_hash")


def ingest_units(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Appends each distinct units row, once, to the Parquet table at ``table``."""
    rows = _distinct_rows(read_stream(spark, source, UNITS, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(writer, checkpoint, available_now)


def usable_charge(charge_col: str = "charge"):
    """A charge text that is not NULL and not empty once outer white space is trimmed."""
    return F.coalesce(trim_space(charge_col) != "", F.lit(False))


def ingest_charges(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> list[StreamingQuery]:
    """Streams distinct usable charges into ``table`` and unusable rows into ``quarantine``.

    Two queries over the same source, each with its own exactly-once file
    sink and checkpoint (``<checkpoint>/clean`` and ``<checkpoint>/quarantine``).
    Quarantined rows keep their repeats.
    """
    rows = read_stream(spark, source, CHARGES, max_files_per_trigger)
    clean = _distinct_rows(rows.where(usable_charge()))
    rejected = rows.where(~usable_charge())
    return [
        _start(
            clean.writeStream.format("parquet").outputMode("append").option("path", table),
            f"{checkpoint}/clean",
            available_now,
        ),
        _start(
            rejected.writeStream.format("parquet").outputMode("append").option("path", quarantine),
            f"{checkpoint}/quarantine",
            available_now,
        ),
    ]


def make_casualties(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Running injuries and deaths per make over distinct unit rows.

    A row already seen adds nothing when it arrives again.  The result at
    ``result`` is rewritten after every batch: veh_make_id, injuries, deaths.
    """
    rows = read_stream(spark, source, UNITS, max_files_per_trigger).select(
        *UNIT_KEY, "veh_make_id", "tot_injry_cnt", "death_cnt"
    )
    totals = (
        rows.dropDuplicates()
        .groupBy("veh_make_id")
        .agg(
            F.sum(null_as_zero("tot_injry_cnt")).cast("bigint").alias("injuries"),
            F.sum(null_as_zero("death_cnt")).cast("bigint").alias("deaths"),
        )
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_rewrite_each_batch(result))
    return _start(writer, checkpoint, available_now)


def alcohol_zips(
    spark: SparkSession,
    source: str,
    persons: DataFrame,
    result: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Running distinct alcohol-related crashes per driver ZIP.

    Streaming units whose first or second factor mentions alcohol are joined
    to the fixed persons table; the result at ``result`` (drvr_zip,
    crash_count) is rewritten after every batch.
    """
    # The fixed side is reduced to distinct (unit, ZIP) rows and stored once
    # in the checkpoint folder before the stream starts, so a micro-batch
    # reads those rows instead of re-scanning and de-duplicating persons.
    zips = (
        persons.select(*UNIT_KEY, "drvr_zip")
        .where(F.col("drvr_zip").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    alcohol = read_stream(spark, source, UNITS, max_files_per_trigger).where(
        any_of([contains_ci("contrib_factr_1_id", "ALCOHOL"), contains_ci("contrib_factr_2_id", "ALCOHOL")])
    )
    counts = (
        alcohol.select(*UNIT_KEY)
        .join(zips, list(UNIT_KEY), "inner")
        .select("drvr_zip", "crash_id")
        .dropDuplicates()
        .groupBy("drvr_zip")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_rewrite_each_batch(result))
    return _start(writer, checkpoint, available_now)


def county_days(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Running distinct crashes per county in each 24 hours that begin at a full hour.

    A crash counts once per county and window, whatever rows report it, and
    late rows count in full.  The result at ``result`` (county, window_start,
    crashes) is rewritten after every batch; rows without a time are skipped.

    The state holds one row per crash and county with its hours, not one for each of
    the 24 windows around them.  A batch adds the windows that its new hours open.
    """
    county = normalize_label("cnty_id")
    hours = (
        read_stream(spark, source, CRASHES, max_files_per_trigger)
        .where("crash_time IS NOT NULL")
        .select(
            "crash_id", F.when(~county.isin("", "NA", "UNKNOWN"), county).alias("county"),
            F.window("crash_time", "1 hour")["start"].alias("hour"),
        )
        .dropDuplicates()
    )
    # The time of a batch is kept with its progress, so a batch that is run again has the same.
    # It tells new hours from earlier ones, so the clock must not be set back between batches.
    crashes = (
        hours.withColumn("arrived", F.current_timestamp())
        .groupBy("crash_id", "county").agg(F.collect_set(F.struct("arrived", "hour")).alias("reports"))
    )
    writer = crashes.writeStream.outputMode("update").foreachBatch(_add_windows(result, f"{checkpoint}/totals"))
    return _start(writer, checkpoint, available_now)


def _windows(reports: Column) -> Column:
    """Starts of the 24-hour windows that hold any of the reported hours."""
    starts = F.transform(reports, lambda r: F.sequence(r["hour"] - F.expr("INTERVAL 23 HOURS"), r["hour"], F.expr("INTERVAL 1 HOUR")))
    return F.array_distinct(F.flatten(starts))


def _add_windows(result: str, totals: str):
    """Adds a batch's new windows to the totals before it.

    Totals alternate between two folders, so those before a batch are whole until it is done.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = F.array_max("reports")["arrived"]
        earlier = F.filter("reports", lambda r: r["arrived"] < latest)
        opened = F.array_except(_windows(F.col("reports")), _windows(earlier))
        counts = (
            batch.select("county", F.explode(opened).alias("window_start"))
            .groupBy("county", "window_start").agg(F.count(F.lit(1)).alias("crashes"))
        )
        if batch_id:
            before = spark.read.schema(counts.schema).parquet(f"{totals}/{(batch_id - 1) % 2}")
            counts = before.unionByName(counts).groupBy("county", "window_start").agg(F.sum("crashes").alias("crashes"))
        current = f"{totals}/{batch_id % 2}"
        counts.write.mode("overwrite").parquet(current)
        spark.read.schema(counts.schema).parquet(current).write.mode("overwrite").parquet(result)

    return write


def locate_units(
    spark: SparkSession,
    units_source: str,
    crashes_source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Appends each unit with each time and place reported for its crash to the Parquet table at ``table``.

    Both sides are kept as state without a time limit, so either may arrive
    first and however late.  Each is free of repeats before they meet, and so is
    the table.  A crash's units are parted by their numbers.  Its times and places
    first meet its parts, one for nearly every crash, and then the units of each, so
    that a bulk crash is shared out and no other is kept more than once.
    """
    units = (
        read_stream(spark, units_source, UNITS, max_files_per_trigger)
        .select(*UNIT_KEY, F.floor(F.col("unit_nbr") / UNITS_TOGETHER).alias("_part"))
    )
    places = read_stream(spark, crashes_source, CRASHES, max_files_per_trigger).dropDuplicates()
    parts = units.select("crash_id", "_part").dropDuplicates().join(places, "crash_id")
    located = units.dropDuplicates().join(parts, ["crash_id", "_part"]).select(*UNIT_KEY, *CRASHES.fieldNames()[1:])
    return _start(located.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint, available_now)
