"""Combinations of circumstances that often meet in a death."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import normalize_label
from crashframe.schema import PERSON_KEY, UNIT_KEY
from crashframe.session import stored

PERSON_FACTORS = ("prsn_rest_id", "prsn_airbag_id", "prsn_helmet_id", "prsn_ejct_id", "prsn_alc_rslt_id", "prsn_drg_rslt_id")
UNIT_FACTORS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")
PLACEHOLDERS = ("", "NA", "UNKNOWN")


def _named(columns: dict[str, str]) -> Column:
    """'name=value' for each column that holds more than a placeholder."""
    values = F.array(*[
        F.when(~normalize_label(c).isin(*PLACEHOLDERS), F.concat(F.lit(f"{name}="), normalize_label(c))) for c, name in columns.items()
    ])
    return F.explode(F.array_compact(values))


def person_factors(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per person: killed, and the sorted distinct factors of the person and its unit."""
    killed = persons.groupBy(*PERSON_KEY).agg(F.max(F.coalesce(normalize_label("prsn_injry_sev_id") == "KILLED", F.lit(False))).alias("killed"))
    own = persons.select(*PERSON_KEY, _named({c: c for c in PERSON_FACTORS}).alias("factor")).groupBy(*PERSON_KEY).agg(
        F.collect_set("factor").alias("own")
    )
    of_unit = units.select(*UNIT_KEY, _named(dict.fromkeys(UNIT_FACTORS, "factor")).alias("factor")).groupBy(*UNIT_KEY).agg(
        F.collect_set("factor").alias("of_unit")
    )
    none = F.array().cast("array<string>")
    factors = F.array_sort(F.array_union(F.coalesce("own", none), F.coalesce("of_unit", none)))
    return killed.join(own, list(PERSON_KEY), "left").join(of_unit, list(UNIT_KEY), "left").select("killed", factors.alias("factors"))


def fatal_factor_combinations(persons: DataFrame, units: DataFrame, least_percent: int = 5) -> DataFrame:
    """factors, persons, killed, killed_share of each set of two or more factors common among the killed.

    A set is common if at least ``least_percent`` of all killed persons, and at least one, have all of it.
    Frequent sets are mined among the killed only.  All persons are then merged by
    their frequent factors, so that each different combination is held against the
    sets once, however many persons share it.
    """
    # Persons with equal factors are one row from here on.
    people = stored(
        person_factors(persons, units).groupBy("factors").agg(F.count(F.lit(1)).alias("persons"), F.count_if("killed").alias("killed")),
        "person-factors",
    )
    dead = people.where("killed > 0").select("factors", F.explode(F.sequence(F.lit(1), "killed"))).select("factors")
    all_dead = people.agg(F.sum("killed")).first()[0] or 0
    least = max(1, -(-all_dead * least_percent // 100))
    # Half a person less, so that rounding can't lift the limit above a whole number.
    found = FPGrowth(itemsCol="factors", minSupport=(least - 0.5) / max(1, all_dead)).fit(dead).freqItemsets
    sets = stored(found.select(F.array_sort("items").alias("set")), "factor-sets")

    frequent = sets.where(F.size("set") == 1).select(F.col("set")[0].alias("factor"))
    numbered = people.withColumn("person_set", F.monotonically_increasing_id())
    merged = (
        numbered.select("person_set", "persons", "killed", F.explode("factors").alias("factor")).join(frequent, "factor")
        .groupBy("person_set", "persons", "killed").agg(F.array_sort(F.collect_list("factor")).alias("factors"))
        .groupBy("factors").agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
    )
    larger = sets.where(F.size("set") > 1).withColumn("first", F.col("set")[0])
    return (
        merged.withColumn("first", F.explode("factors")).join(larger, "first")
        .where(F.size(F.array_except("set", "factors")) == 0)
        .groupBy(F.col("set").alias("factors")).agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
        .withColumn("killed_share", F.col("killed") / F.col("persons"))
    )
