"""Replacing re-delivered crashes in a stored units table.

The table is stored as Parquet partitioned by a crash bucket, a fixed hash
of ``crash_id``.  A merge rewrites only the buckets that hold a re-delivered
crash: their current rows minus the re-delivered crashes, plus the
re-delivery.  A repeated merge of the same delivery yields the same table.

The new bucket contents are first written whole to a ``_merge-`` folder inside
the table, which readers skip, and marked as staged; only then are the buckets
overwritten.  If that stops midway, buckets can be missing from the table, but
not from the staged rows: :func:`finish_merges` puts them in place, and every
merge begins with it.  One merge of a table runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.session import file_system

BUCKET_COLUMN = "crash_bucket"
#: Number of crash buckets; bounds the size of the broadcast bucket list.
DEFAULT_BUCKETS = 64
#: Unit numbers of a crash that are written by one task.  Only bulk crashes have more.
UNITS_TOGETHER = 1024


def crash_bucket(buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("crash_id"), F.lit(buckets)).cast("int")


def _by_bucket(df: DataFrame) -> DataFrame:
    # Rows of one bucket go to few tasks, so each bucket folder gets few
    # files.  Adaptive execution splits a large bucket only between the tasks
    # that it comes from, and a bulk crash may come from one; so its units are
    # also parted by their numbers.  Other crashes have too few to be parted.
    parted = df.withColumn("_part", F.floor(F.col("unit_nbr") / UNITS_TOGETHER))
    return parted.hint("rebalance", BUCKET_COLUMN, "_part").drop("_part")


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    """Adds the bucket, and notes the number of buckets in the schema that Parquet keeps."""
    return df.withColumn(BUCKET_COLUMN, crash_bucket(buckets)).withMetadata("crash_id", {BUCKET_COLUMN: buckets})


def write_crash_table(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Stores ``df`` at ``path`` partitioned by crash bucket, replacing the table."""
    (
        _by_bucket(_bucketed(df, buckets))
        .write.mode("overwrite")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )


def read_crash_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET_COLUMN)


def _put_in_place(spark: SparkSession, path: str, merge: str) -> None:
    """Overwrites the buckets of the table that the staged rows of ``merge`` belong to."""
    staged = spark.read.parquet(f"{merge}/rows")
    (
        _by_bucket(_bucketed(staged, staged.schema["crash_id"].metadata[BUCKET_COLUMN]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )


def finish_merges(spark: SparkSession, path: str) -> None:
    """Completes a merge that stopped after its rows were staged.

    A merge that stopped earlier has not touched the table and is ignored.
    The folders of stopped merges are kept; they are no longer needed after this.
    """
    files, to_path = file_system(spark, path)
    for entry in files.listStatus(to_path(path)):
        merge = f"{path}/{entry.getPath().getName()}"
        if files.exists(to_path(f"{merge}/staged")) and not files.exists(to_path(f"{merge}/done")):
            _put_in_place(spark, path, merge)
            files.create(to_path(f"{merge}/done")).close()


def replace_crashes(spark: SparkSession, path: str, delivery: DataFrame) -> None:
    """Replaces every stored row of each crash in ``delivery`` with the delivered rows.

    Crashes absent from the delivery keep their rows exactly, repeats
    included.  ``delivery`` must have the table's columns.
    """
    finish_merges(spark, path)
    stored = read_crash_table(spark, path)
    columns, buckets = stored.columns, stored.schema["crash_id"].metadata[BUCKET_COLUMN]
    delivered = _bucketed(delivery.select(*columns), buckets)
    delivered_crashes = delivered.select("crash_id").distinct()
    # At most one row per bucket: safe to broadcast, and it lets the scan skip
    # untouched bucket folders.
    touched = F.broadcast(delivered.select(BUCKET_COLUMN).distinct())
    current = spark.read.parquet(path).join(touched, BUCKET_COLUMN, "left_semi")
    kept = current.join(delivered_crashes, "crash_id", "left_anti")
    rewritten = kept.select(*columns, BUCKET_COLUMN).unionByName(delivered)

    files, to_path = file_system(spark, path)
    merge = f"{path}/_merge-{uuid.uuid4().hex}"
    _bucketed(rewritten, buckets).write.parquet(f"{merge}/rows")
    files.create(to_path(f"{merge}/staged")).close()
    _put_in_place(spark, path, merge)
    files.create(to_path(f"{merge}/done")).close()
    # The marks go last, so that rows removed in part are never put in place.
    files.delete(to_path(f"{merge}/rows"), True)
    files.delete(to_path(merge), True)
