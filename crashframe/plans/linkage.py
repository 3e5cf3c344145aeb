"""Crashes linked by the vehicles they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import vin_key
from crashframe.operators.components import min_label_components, with_component_size
from crashframe.operators.relational import shuffled


def shared_vin_links(units: DataFrame) -> DataFrame:
    """Distinct (crash_id, vin) for VINs found in more than one crash."""
    pairs = (
        units.select("crash_id", vin_key("vin").alias("vin"))
        .where(F.col("vin").isNotNull())
        .distinct()
    )
    shared = pairs.groupBy("vin").agg(F.count(F.lit(1)).alias("_crashes")).where(F.col("_crashes") > 1)
    return pairs.join(shuffled(shared.select("vin")), "vin", "left_semi")


def vehicle_linked_crashes(units: DataFrame) -> DataFrame:
    """crash_id, component_id, component_size for crashes linked through shared VINs.

    component_id is the smallest crash id of the group; crashes without a
    shared VIN do not appear.
    """
    components = min_label_components(shared_vin_links(units), "crash_id", "vin")
    return with_component_size(components, "crash_id")
