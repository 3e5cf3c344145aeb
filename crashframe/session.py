"""Spark session settings and shared working folders.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a join into a broadcast join only when the runtime size of
one side is below the threshold, and splits skewed join partitions (a bulk
crash record can hold a large share of all unit rows).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for.  The shuffle partition count is a
#: starting point; AQE coalesces it at runtime.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "crashframe",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep working tables write below this folder,
    which every executor can reach.  A missing setting is an error: the jobs
    never fall back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, folder: str):
    """The Hadoop file system that holds ``folder``, and a function from text to its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(folder).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written below :func:`checkpoint_root` as Parquet and read again.

    This cuts the lineage and computes the rows once, in files that outlive
    any executor.  The folder is removed when the application ends.
    """
    spark = table.sparkSession
    folder = new_work_dir(spark, purpose)
    files, to_path = file_system(spark, folder)
    files.mkdirs(to_path(folder))
    files.deleteOnExit(to_path(folder))
    table.write.parquet(f"{folder}/rows")
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")
