"""Clean stored tables from a raw delivery of all crash tables.

Exact repeats are dropped, numbers held as text become numbers, and rows without a
parent in ``units`` are set aside.  Every table is written by one job that
replaces its folder, so running a refresh again, also after one that stopped
midway, leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans.typed import persons_quarantine, typed_persons, typed_units, units_quarantine
from crashframe.schema import STORED_SCHEMAS, UNIT_KEY

#: Columns that name a row's parent in ``units``.
PARENT_KEYS = {
    "persons": UNIT_KEY, "charges": UNIT_KEY, "endorsements": UNIT_KEY, "restrictions": UNIT_KEY,
    "damages": ("crash_id",), "crashes": ("crash_id",),
}
CLEANED = {"units": typed_units, "persons": typed_persons}
UNREADABLE = {"units": units_quarantine, "persons": persons_quarantine}


def refresh_warehouse(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Writes each table to ``folder``, parted into rows to use and rows without a parent.

    Texts that are no numbers go to ``<name>_unreadable``.  ``tables`` must not be read from ``folder``.
    """
    for name in STORED_SCHEMAS:
        rows = CLEANED.get(name, DataFrame.distinct)(tables[name])
        if name in PARENT_KEYS:
            key = list(PARENT_KEYS[name])
            parents = tables["units"].select(*key, F.lit(False).alias("orphan")).distinct()
            rows = rows.join(parents, key, "left").withColumn("orphan", F.coalesce("orphan", F.lit(True)))
        else:
            rows = rows.withColumn("orphan", F.lit(False))
        rows.write.mode("overwrite").partitionBy("orphan").parquet(f"{folder}/{name}")
    for name, unreadable in UNREADABLE.items():
        unreadable(tables[name]).write.mode("overwrite").parquet(f"{folder}/{name}_unreadable")


def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # A table without rows leaves no file to take the columns from.
    empty = spark.createDataFrame([], STORED_SCHEMAS[name])
    schema = CLEANED.get(name, DataFrame.distinct)(empty).withColumn("orphan", F.lit(False)).schema
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def warehouse_table(spark: SparkSession, folder: str, name: str, orphans: bool = False) -> DataFrame:
    """The clean table ``name``, or the rows set aside because they have no parent."""
    return _written(spark, folder, name).where(F.col("orphan") == orphans).drop("orphan")


def refresh_report(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """table_name, delivered_rows, repeated_rows, orphan_rows, stored_rows of a finished refresh."""
    parts = []
    for name in STORED_SCHEMAS:
        delivered = tables[name].agg(F.count(F.lit(1)).alias("delivered_rows"))
        written = _written(spark, folder, name).agg(
            F.count_if("orphan").alias("orphan_rows"), F.count_if(~F.col("orphan")).alias("stored_rows")
        )
        # Both sides are a single row.
        parts.append(delivered.select(F.lit(name).alias("table_name"), "*").join(written))
    repeated = F.col("delivered_rows") - F.col("orphan_rows") - F.col("stored_rows")
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "delivered_rows", repeated.alias("repeated_rows"), "orphan_rows", "stored_rows"
    )
