"""Every plan that ships reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from crashframe import jobs
from crashframe.plans import reference_sql, reference_sql_names
from crashframe.streaming import reference_sql as stream_sql
from duckdb_compare import assert_same_rows, duckdb_result

PLAN_QUERIES = reference_sql_names()
STREAM_QUERIES = [
    "units_stream_ingest",
    "charges_stream_quarantine",
    "make_casualties_stream",
    "alcohol_zip_stream",
    "county_day_stream",
    "located_units_stream",
]
# Results that may legitimately be empty on the test tables.
MAY_BE_EMPTY = {"persons_per_unit", "male_fatality_crashes"}


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duckdb_result(reference_sql(name), sf001)
    assert_same_rows(got, expected)
    if name not in MAY_BE_EMPTY:
        assert len(got) > 0


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_stream_final_table_matches_reference_sql(spark, sf0001, name):
    got = getattr(jobs, name)(spark, sf0001).toPandas()
    assert_same_rows(got, duckdb_result(stream_sql(name), sf0001))
    assert len(got) > 0


@pytest.mark.parametrize(
    "name, analysis", [("csv_sink", "two_wheeler_units"), ("format_sink", "top_ethnicity_by_body_style")]
)
def test_sinks_round_trip_the_analysis(spark, sf0001, name, analysis):
    got = getattr(jobs, name)(spark, sf0001).toPandas()
    assert_same_rows(got, duckdb_result(reference_sql(analysis), sf0001))


def test_ranked_results_come_in_order(spark, sf001):
    got = jobs.top_speeding_makes(spark, sf001).toPandas()
    expected = duckdb_result(reference_sql("top_speeding_makes"), sf001)
    assert_same_rows(got, expected, ordered=True)
    got = jobs.makes_by_casualty_rank(spark, sf001).toPandas()
    expected = duckdb_result(reference_sql("makes_by_casualty_rank"), sf001)
    assert_same_rows(got, expected, ordered=True)


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_matches_reference_sql_on_odd_tables(spark, data_root, name):
    """The same comparison on a copy of the tables rich in NULLs, repeats and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables next to the scale folders")
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert_same_rows(got, duckdb_result(reference_sql(name), odd))
