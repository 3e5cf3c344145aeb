"""Accident black spots of any shape: density-based clusters of crashes.

Places are filed in cubes whose diagonal is the distance that counts as near.  All
crashes of one cube are near each other, so a cube with enough of them is
dense: they are core crashes of one cluster, and none of their pairs is looked at.
Only places in other cubes are compared with those around them.  A junction
with very many crashes therefore costs no more than as many crashes elsewhere.

What lies around is found through blocks of cubes: everything is filed in its own block, and
whatever looks for neighbours goes to the few blocks that its surroundings reach into, not to each cube there.

Two dense cubes are linked if any two of their crashes are near.  That is
settled by halving their cubes again and again: two small cubes either are near
throughout, or too far apart, or are parted further.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.operators.components import linked_components
from crashframe.operators.relational import shuffled
from crashframe.plans.occurrence import EARTH_METRES, _with_place
from crashframe.session import stored

AXES = ("x", "y", "z")
#: Into how many parts a side of a cube is cut at a time, and where a doubt of less than a millimetre is left.
PARTS = 8
FINEST_METRES = 0.0005
#: Cubes along a side of a block.  Larger blocks mean fewer copies of what looks for neighbours, but more comparisons.
BLOCK = 6
BLOCKS = [f"block_{a}" for a in AXES]


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def _filed(rows: DataFrame) -> DataFrame:
    """Adds the block that holds each row's ``cube``."""
    return rows.withColumns({b: F.floor(F.col("cube")[a] / BLOCK) for a, b in zip(AXES, BLOCKS, strict=True)})


def _reaching(rows: DataFrame, first: Callable[[str], Column], last: Callable[[str], Column]) -> DataFrame:
    """Each row once for every block that has cubes from ``first`` to ``last``, which give a cube's number on an axis."""
    for a, b in zip(AXES, BLOCKS, strict=True):
        rows = rows.withColumn(b, F.explode(F.sequence(F.floor(first(a) / BLOCK), F.floor(last(a) / BLOCK))))
    return rows


def crash_clusters(crashes: DataFrame, metres: float = 100.0, least: int = 5) -> DataFrame:
    """crash_id, cluster_id, core of every crash in a cluster.

    Crashes are near if reported places of theirs lie within ``metres``.  A crash is core if, with itself,
    ``least`` are near.  Near core crashes share a cluster, named after its smallest crash_id; other
    crashes join the one with the smallest cluster_id among those of near core crashes.
    """
    near = 2 * EARTH_METRES * sin(metres / (2 * EARTH_METRES))
    side = near / sqrt(len(AXES))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_earth = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    places = _with_place(crashes).select("crash_id", *[(v * EARTH_METRES).alias(a) for a, v in zip(AXES, on_earth, strict=True)])
    places = places.distinct().withColumn("cube", _cube(side))
    cubes = places.select("cube", "crash_id").distinct().groupBy("cube").agg(
        F.count(F.lit(1)).alias("crashes"), F.min("crash_id").alias("first_id")
    )
    places = stored(
        places.join(cubes, "cube").withColumn("dense", F.col("crashes") >= least).drop("crashes"), "crash-places"
    )

    alone = _reaching(
        places.where("NOT dense").select("crash_id", *AXES),
        lambda a: F.floor((F.col(a) - near) / side), lambda a: F.floor((F.col(a) + near) / side),
    )
    others = _filed(places).select(*BLOCKS, "dense", "first_id", *[F.col(c).alias(f"near_{c}") for c in ("crash_id", *AXES)])
    apart = sum((F.col(a) - F.col(f"near_{a}")) * (F.col(a) - F.col(f"near_{a}")) for a in AXES)
    pairs = stored(
        alone.join(shuffled(others), BLOCKS).where((F.col("crash_id") != F.col("near_crash_id")) & (apart <= near * near))
        .select("crash_id", F.col("near_crash_id").alias("near_id"), "dense", "first_id").distinct(),
        "crash-pairs",
    )
    dense = places.where("dense")
    counted = pairs.select("crash_id", "near_id").distinct().groupBy("crash_id").agg(F.count(F.lit(1)).alias("others"))
    cores = stored(
        dense.select("crash_id").union(counted.where(F.col("others") >= least - 1).select("crash_id")).distinct(), "core-crashes"
    )

    # Of a dense cube's crashes, its first one stands for all.
    near_core = pairs.join(cores.withColumnRenamed("crash_id", "near_id"), "near_id", "left_semi").select(
        "crash_id", F.when(F.col("dense"), F.col("first_id")).otherwise(F.col("near_id")).alias("near_id"), "dense"
    ).distinct()
    links = reduce(DataFrame.union, [
        # Two places outside dense cubes found each other; one of their two links will do.
        near_core.where("dense OR crash_id < near_id").drop("dense").join(cores, "crash_id", "left_semi"),
        dense.select("crash_id", "first_id").distinct(),
        _linked_cubes(dense, near, side),
    ])
    named = linked_components(links, "crash_id", "near_id").withColumnRenamed("node", "crash_id")
    clusters = cores.join(named, "crash_id", "left").select(
        "crash_id", F.coalesce("component_id", "crash_id").alias("cluster_id"), F.lit(True).alias("core")
    )
    joined = (
        near_core.join(cores, "crash_id", "left_anti")
        .join(clusters.select(F.col("crash_id").alias("near_id"), "cluster_id"), "near_id")
        .groupBy("crash_id").agg(F.min("cluster_id").alias("cluster_id")).withColumn("core", F.lit(False))
    )
    return clusters.union(joined)


def _linked_cubes(dense: DataFrame, near: float, side: float) -> DataFrame:
    """First crashes of each two dense cubes that hold crashes near each other."""
    cubes = dense.select("cube", "first_id").distinct()
    looking = _reaching(cubes.toDF("cube_a", "a"), lambda a: F.col("cube_a")[a] - 2, lambda a: F.col("cube_a")[a] + 2)
    beside = reduce(Column.__and__, [F.abs(F.col("cube_a")[a] - F.col("cube_b")[a]) <= 2 for a in AXES])
    open_pairs = (
        looking.join(shuffled(_filed(cubes).withColumnsRenamed({"cube": "cube_b", "first_id": "b"})), BLOCKS)
        .where(beside & F.expr("cube_a < cube_b")).drop(*BLOCKS)
    )
    found = []
    while True:
        side /= PARTS
        parts = dense.select(_cube(side).alias("part"), F.col("first_id").alias("of")).distinct()
        parent = F.struct(*[F.floor(F.col("part")[a] / PARTS).alias(a) for a in AXES])
        parts = parts.select("part", "of", parent.alias("cube"))
        sides = [parts.toDF(f"part_{k}", k, f"cube_{k}") for k in ("a", "b")]
        steps = [F.abs(F.col("part_a")[a] - F.col("part_b")[a]) for a in AXES]
        closest = F.sqrt(sum(F.greatest(s - 1, F.lit(0)) * F.greatest(s - 1, F.lit(0)) for s in steps)) * side
        furthest = F.sqrt(sum((s + 1) * (s + 1) for s in steps)) * side
        last = side <= FINEST_METRES
        checked = stored(
            open_pairs.join(sides[0], ["a", "cube_a"]).join(sides[1], ["b", "cube_b"]).where(closest <= near)
            .select("a", "b", F.col("part_a").alias("cube_a"), F.col("part_b").alias("cube_b"), (F.lit(last) | (furthest <= near)).alias("sure")),
            "cube-pairs",
        )
        linked = checked.where("sure").select("a", "b").distinct()
        found.append(linked)
        open_pairs = checked.where("NOT sure").drop("sure").join(linked, ["a", "b"], "left_anti")
        if last or open_pairs.isEmpty():
            return reduce(DataFrame.union, found)
