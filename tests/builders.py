"""Small hand-made crash tables for edge-case tests.

Rows are given as dicts; every column not named is NULL.  All values are
made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashframe.schema import STORED_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = STORED_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def units(spark, rows):
    return table(spark, "units", rows)


def persons(spark, rows):
    return table(spark, "persons", rows)


def charges(spark, rows):
    return table(spark, "charges", rows)


def damages(spark, rows):
    return table(spark, "damages", rows)


def empty(spark, name):
    return table(spark, name, [])


def unit(crash, nbr, **cols):
    return {"crash_id": crash, "unit_nbr": nbr, **cols}


def person(crash, nbr, prsn=1, **cols):
    return {"crash_id": crash, "unit_nbr": nbr, "prsn_nbr": prsn, **cols}
