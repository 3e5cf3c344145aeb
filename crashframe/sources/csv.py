"""Reading and writing headed CSV files.

Values are kept exactly: no white space is trimmed on either side, a field
holding the delimiter, a quote or a line break is enclosed in double quotes
with inner quotes doubled, and NULL is an empty unquoted field.

Spark can split a CSV file between tasks only if no field spans lines.  So the
reader first looks for fields that do, which takes one parallel scan of the
lines, and reads files whole only where it finds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "﻿"

#: Options shared by reader and writer so that a round trip keeps values.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def fields_span_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any field of the CSV files at ``path`` holds a line break.

    The line on which such a field begins has an opening quote without its end,
    and so an odd number of quotes; every other row has an even number.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


#: Reading: an unquoted empty field is NULL while a quoted empty field
#: ("") stays an empty string.  The parser reports unquoted empty fields as
#: ``nullValue``, so it is set to a character that never occurs in a text.
READ_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "nullValue": "\u0000"}


def _reader(spark: SparkSession, path: str | list[str]) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS).option("multiLine", fields_span_lines(spark, path))


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BYTE_ORDER_MARK):
        return df.withColumnRenamed(first, first[len(BYTE_ORDER_MARK):])
    return df


def read_csv(spark: SparkSession, path: str | list[str], infer_types: bool = True) -> DataFrame:
    """Reads headed CSV with column types inferred from the values.

    Whole numbers become ``int`` or, beyond 32 bits, ``bigint``; a column
    with any non-numeric value stays text.  A byte-order mark at the start
    of the file is not part of the first column name.
    """
    return _strip_bom(_reader(spark, path).option("inferSchema", infer_types).csv(path))


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Reads headed CSV as text and casts columns to ``schema`` by header name.

    Header names are matched regardless of case and order, so a file whose
    columns come in another order still loads correctly; a value that does
    not fit its declared type loads as NULL.  Missing columns are an error, and
    so are files of one folder whose columns come in different orders.
    """
    raw = _strip_bom(
        _reader(spark, path).option("inferSchema", False).option("enforceSchema", False).csv(path)
    )
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    return raw.select(
        *[
            F.col(f"`{by_lower[f.name.lower()]}`").try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as headed CSV into folder ``path``, replacing its contents.

    An empty result still leaves a file holding the header line.  A lone column
    is always quoted: its NULLs would otherwise be blank lines, which Spark drops.
    They read back as empty strings.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", len(df.columns) == 1).csv(path)
