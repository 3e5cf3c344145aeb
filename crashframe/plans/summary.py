"""Headline answers of the ten analyses as one long table.

Counting analyses contribute their row count, ranked analyses one row per
ranked label, and the ethnicity analysis one (body style, ethnicity) pair
per body style.  Columns: analysis, answer_rank, answer_value,
answer_detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators.relational import with_rank
from crashframe.plans import analyses


def _count_answer(name: str, result: DataFrame) -> DataFrame:
    return result.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("analysis"),
        F.lit(1).alias("answer_rank"),
        F.col("n").cast("string").alias("answer_value"),
        F.lit(None).cast("string").alias("answer_detail"),
    )


def _ranked_answer(name: str, ranked: DataFrame, label: str) -> DataFrame:
    return ranked.select(
        F.lit(name).alias("analysis"),
        F.col("answer_rank").cast("int").alias("answer_rank"),
        F.col(label).cast("string").alias("answer_value"),
        F.lit(None).cast("string").alias("answer_detail"),
    )


def answer_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """All ten headline answers; ranks follow each analysis's own order."""
    ethnicity = analyses.top_ethnicity_by_body_style(units, persons)
    # One row per body style, so ranking them in one window is bounded by
    # the number of body styles, not by the data volume.
    ethnicity_ranked = with_rank(ethnicity, [F.col("veh_body_styl_id").asc_nulls_last()], name="answer_rank")
    parts = [
        _count_answer("male_fatality_crashes", analyses.male_fatality_crashes(persons)),
        _count_answer("two_wheeler_units", analyses.two_wheeler_units(units)),
        _ranked_answer(
            "top_makes_fatal_no_airbag",
            analyses.ranked_top_makes_fatal_no_airbag(units, persons),
            "veh_make_id",
        ),
        _count_answer("licensed_hit_and_run", analyses.licensed_hit_and_run(units, persons)),
        _ranked_answer(
            "top_state_no_female", analyses.ranked_top_state_no_female(persons), "drvr_lic_state_id"
        ),
        _ranked_answer(
            "makes_by_casualty_rank", analyses.ranked_makes_by_casualty_rank(units), "veh_make_id"
        ),
        ethnicity_ranked.select(
            F.lit("top_ethnicity_by_body_style").alias("analysis"),
            F.col("answer_rank").cast("int").alias("answer_rank"),
            F.col("veh_body_styl_id").alias("answer_value"),
            F.col("prsn_ethnicity_id").alias("answer_detail"),
        ),
        _ranked_answer("top_alcohol_zips", analyses.ranked_top_alcohol_zips(units, persons), "drvr_zip"),
        _count_answer(
            "insured_severe_no_property", analyses.insured_severe_no_property(units, damages)
        ),
        _ranked_answer(
            "top_speeding_makes",
            analyses.ranked_top_speeding_makes(units, persons, charges),
            "veh_make_id",
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
