"""Readers for crash tables stored as Parquet.

A folder of tables holds one ``<name>.parquet`` file or folder per table.
Tables are read with their declared schema, so a stray type in one file
fails fast instead of changing an answer, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashframe.schema import STORED_SCHEMAS, TABLE_NAMES
from crashframe.sources.config import is_directory


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One crash table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    if name not in STORED_SCHEMAS:
        raise ValueError(f"unknown crash table {name!r}; expected one of {', '.join(STORED_SCHEMAS)}")
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """The named crash tables (all six by default) as lazy DataFrames."""
    return {name: read_table(spark, tables_dir, name) for name in names}


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path for streaming the table ``name`` as arriving files.

    A table stored as a folder of Parquet files streams from the folder.  A
    table stored as one file becomes a glob matching exactly that file,
    because the streaming file source lists folders and patterns only.
    """
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return path
    head, _, tail = path.rpartition("/")
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


#: Tables keyed by unit that can be stored bucketed on the unit key.
UNIT_KEYED = ("units", "persons", "charges", "endorsements", "restrictions")


def save_bucketed_tables(
    tables: dict[str, DataFrame], location: str, buckets: int = 256, prefix: str = "crash_"
) -> dict[str, str]:
    """Stores the unit-keyed tables bucketed by ``(crash_id, unit_nbr)``.

    Each table becomes a Parquet table in the session catalog named
    ``prefix + name`` with its files at ``<location>/<name>``.  Queries that
    de-duplicate on, group by or join on the unit key then read partitions
    that already match and skip those shuffles.  Bucketing on the unit key
    spreads a bulk crash over many buckets (its unit numbers differ); a large
    group of exact copies of one unit row would still fill one bucket, which
    is why the default layout stays unbucketed.  Returns the catalog names.
    """
    names = {}
    for name, df in tables.items():
        if name not in UNIT_KEYED:
            continue
        names[name] = f"{prefix}{name}"
        (
            df.write.mode("overwrite")
            .format("parquet")
            .bucketBy(buckets, "crash_id", "unit_nbr")
            .option("path", f"{location.rstrip('/')}/{name}")
            .saveAsTable(names[name])
        )
    return names


def read_catalog_tables(spark: SparkSession, names: dict[str, str]) -> dict[str, DataFrame]:
    """Tables registered by :func:`save_bucketed_tables`, by crash table name."""
    return {name: spark.table(table) for name, table in names.items()}
