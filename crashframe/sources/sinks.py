"""Writing analysis results in a configured file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashframe.sources.csv import READ_OPTIONS, read_csv_typed, write_csv

#: Formats a result can be written in.
OUTPUT_FORMATS = ("csv", "parquet")
DEFAULT_FORMAT = "csv"


def output_format(value: str | None) -> str:
    """The format to write: ``value`` lower-cased, or csv when missing.

    An unknown format is an error, raised before anything is written.
    """
    fmt = DEFAULT_FORMAT if value is None or str(value).strip() == "" else str(value).strip().lower()
    if fmt not in OUTPUT_FORMATS:
        raise ValueError(f"unknown output format {value!r}; expected one of {', '.join(OUTPUT_FORMATS)}")
    return fmt


def write_result(df: DataFrame, path: str, fmt: str | None = None) -> None:
    """Writes ``df`` into folder ``path`` in format ``fmt``, replacing earlier contents."""
    fmt = output_format(fmt)
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_result(
    spark: SparkSession, path: str, fmt: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Reads a folder written by :func:`write_result` back.

    CSV is read as text and cast to ``schema`` when one is given.
    """
    fmt = output_format(fmt)
    if fmt == "csv":
        if schema is not None:
            return read_csv_typed(spark, path, schema)
        return spark.read.options(**READ_OPTIONS).csv(path)
    return spark.read.format(fmt).load(path)
