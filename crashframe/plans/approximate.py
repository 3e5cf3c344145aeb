"""Approximate reports: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``.  Both are merged
from per-task sketches, so memory per group stays fixed however many rows
or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import age_years, normalize_label, normalize_text, vin_key
from crashframe.schema import PERSON_KEY

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy parameter of ``percentile_approx``: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_crashes_per_licence_state(persons: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct crashes per normalised driver licence state."""
    return persons.groupBy(normalize_label("drvr_lic_state_id").alias("licence_state")).agg(
        F.approx_count_distinct("crash_id", rsd).cast("double").alias("crashes_estimate")
    )


def approx_distinct_vins_per_state(units: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct VINs per plate state as spelled."""
    return (
        units.select("veh_lic_state_id", vin_key("vin").alias("_vin"))
        .where(F.col("_vin").isNotNull())
        .groupBy("veh_lic_state_id")
        .agg(F.approx_count_distinct("_vin", rsd).cast("double").alias("vins_estimate"))
    )


def approx_top_charges(charges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised charge texts holding at least ``min_share`` of all charges.

    Shares are counted per text with map-side partial aggregation; the total
    is a scalar subquery over the same counts.  The shares are exact, which
    is within any tolerance asked of an estimate.
    """
    texts = charges.select(normalize_text("charge").alias("charge")).where(
        F.col("charge").isNotNull() & (F.col("charge") != "")
    )
    counts = texts.groupBy("charge").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return (
        counts.select("charge", (F.col("_rows") / total).alias("share"))
        .where(F.col("share") >= min_share)
    )


def approx_age_quartiles(persons: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th age percentiles per normalised severity."""
    ages = (
        persons.select(*PERSON_KEY, "prsn_age", "prsn_injry_sev_id")
        .distinct()
        .select(
            normalize_label("prsn_injry_sev_id").alias("severity"),
            age_years("prsn_age").alias("age"),
        )
        .where(F.col("age").isNotNull())
    )
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("severity").agg(q.alias("_q")).select(
        "severity",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )
