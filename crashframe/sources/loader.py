"""Loading the six crash tables from the CSV files an environment names.

CSV is parsed once: a loaded table is stored as Parquet, and every caller of the
same application that names the same unchanged files gets the stored table,
with column pruning and filter push-down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.schema import SCHEMAS, TABLE_NAMES
from crashframe.session import checkpoint_root, file_system, new_work_dir
from crashframe.sources.config import Environment, environment
from crashframe.sources.csv import read_csv_typed


def load_environment_tables(spark: SparkSession, env: Environment) -> dict[str, DataFrame]:
    """The six tables of a validated environment, stored with their declared types.

    The stored copies lie below the shared checkpoint folder and are removed when the
    application ends.
    """
    # The tables are independent jobs; submitted from threads they run side by side.
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        tables = pool.map(lambda name: _kept_table(spark, env.inputs[name], name), TABLE_NAMES)
        return dict(zip(TABLE_NAMES, tables, strict=True))


def load_crash_tables(
    spark: SparkSession, config: Mapping | str, env: str
) -> dict[str, DataFrame]:
    """Validates ``env`` in ``config`` and loads its six CSV tables.

    The whole configuration is checked before any file is read.
    """
    return load_environment_tables(spark, environment(spark, config, env))


def _kept_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The CSV files at ``path`` as a stored table; parsed only if no caller has stored these files yet."""
    application = f"{checkpoint_root(spark)}/loaded-{spark.sparkContext.applicationId}"
    kept = f"{application}/{name}-{_delivery_version(spark, path)}"
    files, to_path = file_system(spark, kept)
    if not files.exists(to_path(kept)):
        rows = new_work_dir(spark, "loading")
        read_csv_typed(spark, path, SCHEMAS[name]).write.parquet(rows)
        files.mkdirs(to_path(application))
        files.deleteOnExit(to_path(application))
        # A complete table appears under its name at once.  If another caller was faster, its copy serves as well.
        if files.exists(to_path(kept)) or not files.rename(to_path(rows), to_path(kept)):
            files.delete(to_path(rows), True)
    return spark.read.schema(SCHEMAS[name]).parquet(kept)


def _delivery_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, lengths and modification times of all files at ``path``."""
    files, to_path = file_system(spark, path)
    found = []
    for root in files.globStatus(to_path(path)) or []:
        inner = files.listFiles(root.getPath(), True)
        while inner.hasNext():
            file = inner.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count of loaded tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
