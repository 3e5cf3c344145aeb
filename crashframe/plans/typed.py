"""Typed copies of the units and persons tables.

Numbers delivered as text are converted strictly; every value that is not
NULL and does not convert is set aside in a quarantine table, one row per
key, column and raw text, so nothing is lost silently.  Exact repeats are
removed; rows of one key that differ in any column stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import strict_decimal, strict_int
from crashframe.schema import PERSON_KEY, UNIT_KEY, UNIT_NUMERIC_TEXT

#: Person columns converted, with their parser.
PERSON_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "prsn_age": strict_int,
    "prsn_bac_test_rslt": strict_decimal,
}
UNIT_CONVERSIONS: dict[str, Callable[[Column], Column]] = {c: strict_int for c in UNIT_NUMERIC_TEXT}


def _convert(df: DataFrame, conversions: dict[str, Callable[[Column], Column]]) -> DataFrame:
    return df.distinct().withColumns({c: parse(F.col(c)) for c, parse in conversions.items()})


def _quarantine(
    df: DataFrame, key: Sequence[str], conversions: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    cols = list(conversions)
    raw = df.select(*key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(key), cols, "column_name", "raw_value"
    )
    failed = None
    for c, parse in conversions.items():
        test = (F.col("column_name") == c) & parse(F.col("raw_value")).isNull()
        failed = test if failed is None else failed | test
    return raw.where(F.col("raw_value").isNotNull() & failed).distinct()


def typed_units(units: DataFrame) -> DataFrame:
    """Distinct units rows with model year, force directions and proof id as int."""
    return _convert(units, UNIT_CONVERSIONS)


def units_quarantine(units: DataFrame) -> DataFrame:
    """crash_id, unit_nbr, column_name, raw_value of unit texts that did not convert."""
    return _quarantine(units, UNIT_KEY, UNIT_CONVERSIONS)


def typed_persons(persons: DataFrame) -> DataFrame:
    """Distinct persons rows with age as int and blood alcohol as double."""
    return _convert(persons, PERSON_CONVERSIONS)


def persons_quarantine(persons: DataFrame) -> DataFrame:
    """Person key, column_name, raw_value of person texts that did not convert."""
    return _quarantine(persons, PERSON_KEY, PERSON_CONVERSIONS)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """column_name, quarantined: set-aside values per column."""
    return quarantine.groupBy("column_name").agg(F.count(F.lit(1)).alias("quarantined"))


def store_typed(typed: DataFrame, quarantine: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the typed table, its quarantine and per-column quarantine counts.

    Returns the folder of each part: ``table``, ``quarantine`` and
    ``quarantine_counts``.  The counts are computed from the written
    quarantine, so the conversions run once.
    """
    spark = typed.sparkSession
    paths = {p: f"{out_dir.rstrip('/')}/{p}" for p in ("table", "quarantine", "quarantine_counts")}
    typed.write.mode("overwrite").parquet(paths["table"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    quarantine_counts(spark.read.parquet(paths["quarantine"])).write.mode("overwrite").parquet(
        paths["quarantine_counts"]
    )
    return paths
