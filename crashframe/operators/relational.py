"""Reusable joins, aggregates and rankings.

These operators are written so that a key holding a large share of all rows
(for example a bulk crash record) never lands whole in one task:

* aggregates rely on Spark's partial (map-side) aggregation, and distinct
  counts are planned as a two-level aggregate on ``(keys, child)`` first;
* joins on a crash key are made between de-duplicated key sets, so each side
  holds one row per crash, or rely on adaptive skew-join splitting;
* rankings use ``orderBy().limit()`` (a bounded top-k on each task) or a
  ``row_number`` filter that Spark plans as a per-task group limit before
  the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that grows with the data: both sides are dealt out by key.

    Spark estimates a side from the size of its compressed files and the columns kept.
    A few key columns of a wide table then look small enough to broadcast, and millions
    of rows pass through the driver.  This rules that out.
    """
    return df.hint("merge")


def ranking_order(measure: str, label: str | Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then label(s) ascending with NULL last."""
    labels = [label] if isinstance(label, str) else list(label)
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in labels]


def top_k(df: DataFrame, measure: str, label: str | Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by label, NULL last.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps only its
    own ``k`` best rows, so the final merge is bounded by ``k`` per task.
    """
    return df.orderBy(*ranking_order(measure, label)).limit(k)


def rank_slice(
    df: DataFrame, measure: str, label: str | Sequence[str], first: int, last: int
) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based, inclusive) of the ranking."""
    return (
        df.orderBy(*ranking_order(measure, label))
        .offset(first - 1)
        .limit(last - first + 1)
    )


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Adds a 1-based ``row_number`` within each partition (no shared ranks)."""
    window = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_name: str | None = None,
) -> DataFrame:
    """First ``n`` rows of each group by ``order``.

    A ``row_number() <= n`` filter becomes a ``WindowGroupLimit``: each task
    keeps at most ``n`` rows per group before the shuffle, so a dominant
    group costs no more than any other.
    """
    name = rank_name or "_rank"
    ranked = with_rank(df, order, group, name).where(F.col(name) <= n)
    return ranked if rank_name else ranked.drop(name)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, keys: Sequence[str], more_than: int) -> DataFrame:
    """Keys with more than ``more_than`` rows, repeats included (NULL is a key)."""
    return group_count(df, keys).where(F.col("row_count") > more_than)


def key_fanout(
    df: DataFrame, keys: Sequence[str], child: str, more_than: int
) -> DataFrame:
    """Keys with more than ``more_than`` distinct non-NULL ``child`` values.

    Counted in two levels: distinct (keys, child) pairs, shuffled on all of
    their columns, then a count per key with map-side partial counts.  A
    single ``count(DISTINCT child)`` would send every distinct child of a
    key to one task, which a bulk crash with thousands of units turns into
    a straggler.
    """
    present = df.where(F.col(child).isNotNull())
    counts = count_distinct_per_group(present, keys, [child], "child_count")
    return counts.where(F.col("child_count") > more_than)


def count_distinct_per_group(
    df: DataFrame, group: Sequence[str], entity: Sequence[str], name: str
) -> DataFrame:
    """Distinct ``entity`` combinations (NULL equal to NULL) per ``group``.

    The same two-level plan as :func:`key_fanout`: distinct (group, entity)
    rows first, then a partial-aggregated count per group, so a dominant
    group is counted on every task before the shuffle.
    """
    return (
        df.select(*group, *entity)
        .distinct()
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias(name))
    )


def keys_matching(df: DataFrame, key: Sequence[str], predicate: Column) -> DataFrame:
    """Distinct keys that have at least one row satisfying ``predicate``."""
    return df.where(predicate).select(*key).distinct()


def drop_groups_matching(
    df: DataFrame, key: Sequence[str], predicate: Column
) -> DataFrame:
    """Removes every row of each group that holds a row matching ``predicate``.

    The matching keys are de-duplicated before the anti-join, so the right
    side has one row per group however many rows match.
    """
    return df.join(keys_matching(df, key, predicate), list(key), "left_anti")


def most_frequent_values(
    df: DataFrame, column: str, n: int, exclude: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``column`` (ties by value).

    Rows are counted, or, when ``df`` is already aggregated, their
    ``weight`` column is summed.  The result never exceeds ``n`` rows, which
    is what makes it safe to broadcast in :func:`keep_frequent_values`.
    """
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    wanted = F.col(column).isNotNull() & ~F.col(column).isin(list(exclude))
    # Excluded values rank last instead of being filtered out before the
    # aggregate, so several lists read from one ``df`` share a single
    # aggregate plan; they are dropped after the limit.
    counted = df.groupBy(column).agg(measure.alias("_rows")).withColumn(
        "_rows", F.when(wanted, F.col("_rows"))
    )
    return top_k(counted, "_rows", column, n).where(wanted).select(column)


def keep_frequent_values(
    df: DataFrame,
    source: DataFrame,
    column: str,
    n: int,
    exclude: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``n`` most frequent in ``source``."""
    top = most_frequent_values(source, column, n, exclude, weight)
    return df.join(F.broadcast(top), column, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join treating NULL keys as equal; key columns kept from ``left``."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[right[k] for k in keys])
