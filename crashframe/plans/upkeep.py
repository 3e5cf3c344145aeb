"""The casualty profile of vehicle makes, kept current by signed changes.

The profile is a sum over crashes.  So when crashes are corrected or withdrawn, what
their old rows added is taken away and what their new rows add is put on
top; no other crash is counted again.  Each delivery's gains and losses are stored
as one folder, and the profile is the sum of all folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans.insights import make_casualty_profile
from crashframe.session import file_system

MEASURES = ("units", "crashes", "injuries", "deaths")
FIRST = "first"


def start_profile(units: DataFrame, folder: str) -> None:
    """Stores the profile of ``units`` in ``folder`` as its first gains."""
    make_casualty_profile(units).write.mode("overwrite").parquet(f"{folder}/delivery={FIRST}")


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gains (above 0) and losses per make when the units rows ``before`` of some crashes become ``after``."""
    lost = make_casualty_profile(before).select("veh_make_id", *[(-F.col(c)).alias(c) for c in MEASURES])
    changes = _summed(lost.unionByName(make_casualty_profile(after)))
    return changes.where(" OR ".join(f"{c} <> 0" for c in MEASURES))


def record_delivery(spark: SparkSession, folder: str, delivery: str, before: DataFrame, after: DataFrame) -> None:
    """Adds the changes of one delivery to the profile in ``folder``.

    ``before`` holds all current rows of the crashes it corrects or withdraws, ``after`` those they
    get.  A delivery recorded before changes nothing, and one that stopped midway is written anew.
    """
    path = f"{folder}/delivery={delivery}"
    files, to_path = file_system(spark, path)
    if not files.exists(to_path(f"{path}/_SUCCESS")):
        profile_changes(before, after).write.mode("overwrite").parquet(path)


def current_profile(spark: SparkSession, folder: str) -> DataFrame:
    """veh_make_id, units, crashes, injuries, deaths after all recorded deliveries; makes without units are left out."""
    return _summed(spark.read.parquet(folder)).where("units > 0")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("veh_make_id").agg(*[F.sum(c).alias(c) for c in MEASURES])
