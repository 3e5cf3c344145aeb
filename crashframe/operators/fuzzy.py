"""Joining texts that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.operators.relational import shuffled


def _deletions(text: Column) -> Column:
    """The text itself and every text that is left when one character is taken out."""
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array())))


def within_one_edit(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Distinct pairs of texts that at most one inserted, deleted or replaced character tells apart.

    Two such texts have a common deletion: each itself or short of one
    character.  So an equality join over deletions finds all pairs, and only those it
    finds are compared.  NULL fits nothing.
    """
    one, other = (
        table.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        .withColumn("deletion", F.explode(_deletions(F.col(name))))
        for table, column, name in ((left, left_text, "_left"), (right, right_text, "_right"))
    )
    return (
        one.join(shuffled(other), "deletion")
        .where(F.levenshtein("_left", "_right", 1) >= 0)
        .select(F.col("_left").alias(left_text), F.col("_right").alias(right_text))
        .distinct()
    )
