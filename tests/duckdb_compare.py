"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from crashframe.schema import STORED_SCHEMAS


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with the crash tables registered as views."""
    con = duckdb.connect()
    try:
        for name in STORED_SCHEMAS:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        return con.execute(sql).df()
    finally:
        con.close()


def _cell(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", round(v, 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("2list", tuple(_cell(x) for x in v))
    if isinstance(v, bool):
        return ("1num", float(v))
    if isinstance(v, int):
        return ("1num", float(v))
    return ("3str", str(v))


def _ordered_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Same column names and the same rows as a multiset (or in order)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    if ordered:
        a, e = _ordered_rows(actual), _ordered_rows(expected)
    else:
        a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
