"""Persons data that can be published without telling who is meant.

Everyone in the extract shares age band, gender and ZIP with at least nine others.
Where a combination is too rare, ZIP and then age are made coarser; who is still too
rare is left out.  After one pass over the persons only counts per combination are
handled, and the rows of the extract are made from these counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.expressions import age_years, normalize_label
from crashframe.schema import PERSON_KEY

SHARED = ("age_band", "gender", "zip")
PUBLISHED = (*SHARED, "severity")
#: What becomes coarser from one attempt to the next, in SQL.
COARSER = ({}, {"zip": "substring(zip, 1, 3)"}, {"zip": "cast(null as string)"}, {"age_band": "cast(null as int)"})
#: Rows made from a count at a time.
BLOCK = 4096


def person_groups(persons: DataFrame) -> DataFrame:
    """age_band, gender, zip, severity and the number of ``persons`` with them.

    Of different texts reported for one person, the smallest counts.
    """
    raw = ("prsn_age", "prsn_gndr_id", "drvr_zip", "prsn_injry_sev_id")
    start = F.substring("drvr_zip", 1, 5)
    return (
        persons.groupBy(*PERSON_KEY).agg(*[F.min(c).alias(c) for c in raw])
        .groupBy(
            (F.floor(age_years("prsn_age") / 10) * 10).cast("int").alias("age_band"),
            normalize_label("prsn_gndr_id").alias("gender"),
            F.when(start.rlike(r"^[0-9]{5}\z"), start).alias("zip"),
            normalize_label("prsn_injry_sev_id").alias("severity"),
        )
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def public_groups(groups: DataFrame, least: int = 10) -> DataFrame:
    """The groups as they may be published, and whether they are: ``published`` is false for those too rare at the end."""
    together = F.sum("persons").over(Window.partitionBy(*SHARED))
    rest, parts = groups, []
    for coarser in COARSER:
        rest = (
            rest.withColumns({c: F.expr(sql) for c, sql in coarser.items()}).groupBy(*PUBLISHED).agg(F.sum("persons").alias("persons"))
            .withColumn("published", together >= least)
        )
        parts.append(rest.where("published"))
        rest = rest.where("not published").drop("published")
    return reduce(DataFrame.unionByName, [*parts, rest.withColumn("published", F.lit(False))])


def public_rows(groups: DataFrame) -> DataFrame:
    """One row per published person.  Rows of a large group are made by many tasks."""
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        groups.where("published")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("persons") - 1, F.lit(BLOCK))))
        .repartition(tasks, *PUBLISHED, "start")
        .select(*PUBLISHED, F.explode(F.sequence(F.lit(1), F.least(F.lit(BLOCK), F.col("persons") - F.col("start")))).alias("_row"))
        .drop("_row")
    )


def left_out(groups: DataFrame) -> DataFrame:
    """One row: ``published`` and ``left_out`` persons."""
    sums = [F.coalesce(F.sum(F.when(test, F.col("persons"))), F.lit(0)) for test in (F.col("published"), ~F.col("published"))]
    return groups.agg(sums[0].alias("published"), sums[1].alias("left_out"))
