"""Belted drivers matched with comparable unbelted ones.

Belted and unbelted drivers differ in more than the belt, such as in age and
drinking.  Comparing deaths within pairs of drivers who agree in these traits
takes such differences out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.expressions import normalize_label
from crashframe.schema import PERSON_KEY, UNIT_KEY
from crashframe.session import stored

TRAITS = ("prsn_age", "prsn_gndr_id", "prsn_alc_rslt_id", "veh_body_styl_id")
#: Parts in which the drivers with equal traits are numbered.
PARTS = 64


def belted_and_unbelted_drivers(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Key, belted, killed and traits of each driver who is either belted or not; the smallest text of a trait counts."""

    def seen(condition):
        return F.max(F.coalesce(condition, F.lit(False)))

    restraint = normalize_label("prsn_rest_id")
    drivers = (
        persons.groupBy(*PERSON_KEY)
        .agg(
            seen(normalize_label("prsn_type_id") == "DRIVER").alias("driver"), seen(restraint.contains("BELT")).alias("belted"),
            seen(restraint == "NONE").alias("unbelted"), seen(normalize_label("prsn_injry_sev_id") == "KILLED").alias("killed"),
            *[F.min(normalize_label(c)).alias(c) for c in TRAITS[:-1]],
        )
        .where("driver AND belted <> unbelted")
    )
    styles = units.groupBy(*UNIT_KEY).agg(F.min(normalize_label(TRAITS[-1])).alias(TRAITS[-1]))
    return drivers.join(styles, list(UNIT_KEY), "left").select(*PERSON_KEY, "belted", "killed", *TRAITS)


def belt_effect_matches(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Key, belted, killed and match_id of each driver; a match_id is shared by one belted and one unbelted driver.

    Only drivers who agree in all traits are matched, and as many as possible.  They are
    numbered among those of their kind, and equal numbers meet.  Numbers are given in
    parts, each beginning where the one before ends, so that traits which very many
    drivers share don't go to one task.
    """
    drivers = stored(
        belted_and_unbelted_drivers(persons, units)
        .withColumn("alike", F.sha2(F.to_json(F.struct(*TRAITS)), 256))
        .withColumn("part", F.pmod(F.xxhash64(*PERSON_KEY), F.lit(PARTS))),
        "belt-drivers",
    )
    kind = ["alike", "belted"]
    sizes = drivers.groupBy(*kind, "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(*kind).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*kind, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    pairs = sizes.groupBy("alike").agg(
        F.least(*[F.coalesce(F.sum(F.when(F.col("belted") == b, F.col("size"))), F.lit(0)) for b in (True, False)]).alias("pairs")
    )
    within = Window.partitionBy(*kind, "part").orderBy(*PERSON_KEY)
    number = F.col("start") + F.row_number().over(within)
    return (
        drivers.join(starts, [*kind, "part"]).withColumn("number", number).join(pairs, "alike")
        .select(*PERSON_KEY, "belted", "killed", F.when(F.col("number") <= F.col("pairs"), F.xxhash64("alike", "number")).alias("match_id"))
    )


def matched_death_shares(matches: DataFrame) -> DataFrame:
    """One row: pairs, the killed share of their belted and unbelted drivers, and how much lower the first is."""
    share = {b: F.avg(F.when(F.col("belted") == b, F.col("killed").cast("int"))) for b in (True, False)}
    return matches.where("match_id IS NOT NULL").agg(
        F.count_if("belted").alias("pairs"), share[True].alias("belted_killed_share"), share[False].alias("unbelted_killed_share"),
        (share[False] - share[True]).alias("difference"),
    )
