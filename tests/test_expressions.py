"""Column expressions on hand-picked values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashframe.functions import expressions as X


def evaluate(spark, expr_fn, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_damage_level_reads_digits_after_first_damaged_with_digits(spark):
    values = ["DAMAGED 4", "INVALID VALUE", "DAMAGED 5", "3 DAMAGED  1 MINIMUM 2", "damaged 5",
              "DAMAGED 99999999999", "DAMAGED7 HIGHEST", "DAMAGED X DAMAGED 6", None]
    assert evaluate(spark, X.damage_level, values) == [4, None, 5, 1, None, None, 7, 6, None]


def test_strict_int_accepts_only_sign_and_digits(spark):
    values = ["12", "-3", "1.5", "NR", "", " 7", "2.0", "99999999999", "12\n", None]
    assert evaluate(spark, X.strict_int, values) == [12, -3, None, None, None, None, None, None, None, None]


def test_strict_int_is_idempotent_on_integers(spark):
    assert evaluate(spark, X.strict_int, [5, None, -2], "int") == [5, None, -2]


def test_strict_decimal_is_idempotent_on_numbers(spark):
    assert evaluate(spark, X.strict_decimal, [0.0005, 12345678.0, None], "double") == [0.0005, 12345678.0, None]


def test_strict_decimal(spark):
    values = ["0.12", "12", ".5", "3.", "NA", "", "-0.1", "1.2.3", " 0.1", None]
    assert evaluate(spark, X.strict_decimal, values) == [0.12, 12.0, 0.5, 3.0, None, None, None, None, None, None]


def test_whole_number_text_for_type_audit(spark):
    assert evaluate(spark, X.whole_number_text, ["12", "1.5", "NR", None]) == [True, False, False, None]


def test_normalisation_trims_spaces_tabs_and_line_breaks(spark):
    values = ["  none\t", "Jardín", "a \t b", "\nX\r\n", None, ""]
    assert evaluate(spark, X.normalize_label, values) == ["NONE", "JARDÍN", "A \t B", "X", None, ""]
    assert evaluate(spark, X.normalize_text, values) == ["NONE", "JARDÍN", "A B", "X", None, ""]


def test_vin_key(spark):
    values = [" 1hgcm82633a004352 ", "00000000000000000", "UNKNOWN", "1HGCM82633A00435", None, "1HGCM82633A004352X"]
    assert evaluate(spark, X.vin_key, values) == ["1HGCM82633A004352", None, None, None, None, None]


@pytest.mark.parametrize(
    "text, hour",
    [("14:35", 14), ("2:05 AM", 2), ("12:10 am", 0), ("12:10 PM", 12), ("1:00 pm", 13), ("24:10", None),
     ("unknown", None), (" 09:59 ", 9), ("9:5", None), ("13:00 PM", None), ("0:00", 0), ("2:05  AM", None)],
)
def test_clock_hour(spark, text, hour):
    assert evaluate(spark, X.clock_hour, [text]) == [hour]


def test_age_years(spark):
    assert evaluate(spark, X.age_years, ["0", "110", "111", "17.5", "-1", "UNK", "", None, "045"]) == [
        0, 110, None, None, None, None, None, None, 45,
    ]
