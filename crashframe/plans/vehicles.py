"""Vehicles behind misread VINs, and numbers of different vehicles over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions.expressions import vin_key
from crashframe.operators.fuzzy import within_one_edit
from crashframe.operators.relational import shuffled

#: Base-2 logarithm of the registers of a daily sketch; estimates then err by about 0.8%.
SKETCH_BITS = 14


def known_vins(units: DataFrame) -> DataFrame:
    """vin: the distinct plausible VINs of units."""
    return units.select(vin_key("vin").alias("vin")).where("vin IS NOT NULL").distinct()


def misread_vins(readings: DataFrame, vins: DataFrame) -> DataFrame:
    """crash_id, unit_nbr, reading and each known vin that the reading fits but for one character.

    Equal readings are looked up once, so a text noted for very many units costs no more.
    """
    fitting = within_one_edit(readings, vins, "reading", "vin")
    return readings.select("crash_id", "unit_nbr", "reading").distinct().join(shuffled(fitting), "reading").select(
        "crash_id", "unit_nbr", "reading", "vin"
    )


def store_daily_vehicles(units: DataFrame, crashes: DataFrame, path: str) -> None:
    """Writes one row per day with a crash of a known vehicle: day and a sketch of its VINs.

    A crash belongs to the day of its earliest time; crashes without one are skipped.
    """
    days = crashes.where("crash_time IS NOT NULL").groupBy("crash_id").agg(F.to_date(F.min("crash_time")).alias("day"))
    seen = units.select("crash_id", vin_key("vin").alias("vin")).where("vin IS NOT NULL").distinct()
    (
        seen.join(days, "crash_id").groupBy("day").agg(F.hll_sketch_agg("vin", SKETCH_BITS).alias("vehicles"))
        .write.mode("overwrite").parquet(path)
    )


def vehicles_per_period(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """last_day and vehicles_estimate, the different vehicles of the ``days`` days that end with it.

    Reads the sketches that :func:`store_daily_vehicles` wrote, never the
    crash tables.  A vehicle in several crashes of a period counts once.
    """
    daily = spark.read.parquet(path)
    covers = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (
        daily.select(covers.alias("last_day"), "vehicles")
        .join(daily.select(F.col("day").alias("last_day")), "last_day", "left_semi")
        .groupBy("last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("vehicles_estimate"))
    )
