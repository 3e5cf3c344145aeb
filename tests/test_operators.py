"""Reusable operators on tiny hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashframe.operators import relational as R


def test_drop_groups_matching_removes_whole_groups(spark):
    df = spark.createDataFrame(
        [(1, "MALE"), (1, "Female"), (2, "MALE"), (2, None), (3, "FEMALE")], "crash_id long, g string"
    )
    kept = R.drop_groups_matching(df, ["crash_id"], F.upper("g") == "FEMALE")
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "MALE"), (2, None)]


def test_rank_slice_and_top_k_break_ties_by_label_with_null_last(spark):
    df = spark.createDataFrame(
        [("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", None), ("e", 1)], "label string, n long"
    )
    assert [r.label for r in R.top_k(df, "n", "label", 3).collect()] == ["c", "a", "b"]
    assert [r.label for r in R.rank_slice(df, "n", "label", 3, 5).collect()] == ["b", None, "e"]
    assert [r.label for r in R.rank_slice(df, "n", "label", 6, 8).collect()] == ["d"]


def test_top_per_group_with_rank(spark):
    df = spark.createDataFrame(
        [("TX", "FORD", 3), ("TX", "KIA", 3), ("TX", "BMW", 1), ("OK", None, 2), ("OK", "VW", 2)],
        "state string, make string, n long",
    )
    got = R.top_per_group(df, ["state"], R.ranking_order("n", "make"), 2, "rank").collect()
    assert sorted((r.state, r.rank, r.make) for r in got) == [
        ("OK", 1, "VW"), ("OK", 2, None), ("TX", 1, "FORD"), ("TX", 2, "KIA"),
    ]


def test_key_fanout_ignores_null_children_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, None), (1, 3), (2, 1), (2, 2)], "crash_id long, unit_nbr int"
    )
    assert [tuple(r) for r in R.key_fanout(df, ["crash_id"], "unit_nbr", 2).collect()] == [(1, 3)]


def test_null_safe_semi_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None), (1, "A"), (2, "A")], "k long, c string")
    right = spark.createDataFrame([(1, None)], "k long, c string")
    got = R.null_safe_join(left, right, ["k", "c"], "left_semi").collect()
    assert [tuple(r) for r in got] == [(1, None)]


def test_frequent_values_list_is_bounded(spark):
    df = spark.createDataFrame([(c,) for c in "aaabbcdd" + "N" * 9], "colour string")
    top = R.most_frequent_values(df, "colour", 2, exclude=["N"])
    assert [r.colour for r in top.collect()] == ["a", "b"]
    kept = R.keep_frequent_values(df, df, "colour", 2, exclude=["N"])
    assert kept.count() == 5
