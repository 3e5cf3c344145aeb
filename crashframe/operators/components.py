"""Connected components of links held in DataFrames.

Every node starts with its own id as its label, and labels only decrease.  In
each round a node looks at the labels its neighbours carry and

* takes the smallest of them,
* hands that label to the node its old label names, so that a whole tree of
  nodes moves at once, and
* takes the label of its label.

Trees therefore merge and flatten together, and the number of rounds grows
with the logarithm of the number of nodes, whatever the order of ids along a
chain of links.  There is no limit on rounds: labels are ids of the same
component and only fall, so the loop must end.  Labels are written to the
shared working folder each round, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.session import stored


def min_label_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node``, ``component_id`` for every node with an edge.

    ``edges`` has one row per (node, via) link, e.g. (crash_id, vin): nodes
    that share a ``via`` are linked.  The component id is the smallest node id
    of the component.
    """
    links = stored(edges.select(F.col(node).alias("node"), F.col(via).alias("via")).distinct(), "component-links")

    def nearest(labels: DataFrame) -> DataFrame:
        by_via = links.join(labels, "node").groupBy("via").agg(F.min("label").alias("label"))
        return links.join(by_via, "via").groupBy("node").agg(F.min("label").alias("near"))

    return _settled(links.select("node").distinct(), nearest).toDF(node, "component_id")


def linked_components(links: DataFrame, left: str, right: str, known: DataFrame | None = None) -> DataFrame:
    """``node``, ``component_id`` for every node named in a pair of ``links``.

    ``known`` is an earlier result over a part of the same links.  Labels start
    from it, which saves rounds.
    """
    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    both = stored(pairs.union(pairs.select("other", "node")).distinct(), "component-links")

    def nearest(labels: DataFrame) -> DataFrame:
        others = labels.withColumnRenamed("node", "other")
        return both.join(others, "other").groupBy("node").agg(F.min("label").alias("near"))

    return _settled(both.select("node").distinct(), nearest, known).toDF("node", "component_id")


def _settled(
    nodes: DataFrame, nearest: Callable[[DataFrame], DataFrame], known: DataFrame | None = None
) -> DataFrame:
    labels = nodes.select("node", F.col("node").alias("label"))
    if known is not None:
        labels = nodes.join(known, "node", "left").select("node", F.coalesce("component_id", "node").alias("label"))
    while True:
        seen = labels.join(nearest(labels), "node")
        offers = (
            seen.select("node", F.least("label", "near").alias("label"))
            .union(seen.select(F.col("label").alias("node"), F.col("near").alias("label")))
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        parents = offers.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        before = labels.withColumnRenamed("label", "before")
        new = stored(
            offers.join(parents, "label").join(before, "node")
            .select("node", F.least("label", "parent").alias("label"), "before"),
            "component-labels",
        )
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("before")).isEmpty():
            return labels


def with_component_size(components: DataFrame, node: str) -> DataFrame:
    """Adds component_size, the number of nodes sharing each component id."""
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select(node, "component_id", "component_size")
