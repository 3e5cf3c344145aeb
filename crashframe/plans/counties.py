"""Counties of crashes reported without one, taken from the nearest crash whose county is known.

Known places are filed in cubes within cubes.  A search starts with the whole earth
and goes down: at each level it keeps the cubes that may hold the nearest place,
which are those no farther than another cube's farthest corner.  So it is exact at any
distance, and a place in open country isn't compared with every crash of the next city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import normalize_label
from crashframe.plans.occurrence import EARTH_METRES, _with_place
from crashframe.session import stored

NO_COUNTY = ("", "NA", "UNKNOWN")
AXES = ("x", "y", "z")
#: Sides of the cubes in metres.  Eight of the first hold the earth, and each side is an eighth of the one before.
SIDES = tuple(float(2**power) for power in range(24, 2, -3))
#: Rounding allowed for when distances are compared, in square metres.
SLACK = 1e-3


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def _in_space(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return places.withColumns({a: point * EARTH_METRES for a, point in zip(AXES, points, strict=True)})


def _surface_metres(place: str, other: str) -> Column:
    """Great-circle distance between two structs of latitude and longitude."""
    lat, lon = (F.radians(F.col(f"{other}.{c}") - F.col(f"{place}.{c}")) / 2 for c in ("latitude", "longitude"))
    shrink = F.cos(F.radians(f"{place}.latitude")) * F.cos(F.radians(f"{other}.latitude"))
    share = F.sin(lat) * F.sin(lat) + shrink * F.sin(lon) * F.sin(lon)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(F.lit(1.0), share)))


def _squares(ends: list[Column]) -> Column:
    return sum((end * end for end in ends[1:]), ends[0] * ends[0])


def nearest_known(asked: DataFrame, known: DataFrame) -> DataFrame:
    """latitude, longitude of each place ``asked`` for, and ``nearest``: distance_m, crash_id and county.

    ``known`` holds latitude, longitude, crash_id and county.  Of equally near crashes the smallest counts.
    """
    places = stored(
        _in_space(known.groupBy("latitude", "longitude").agg(F.min(F.struct("crash_id", "county")).alias("crash"))), "known-places"
    )
    levels = F.array(*[
        F.struct(F.lit(i).alias("level"), _cube(outer).alias("outer"), _cube(inner).alias("cube"))
        for i, (outer, inner) in enumerate(zip(SIDES, SIDES[1:]))
    ])
    ends = [f(a).alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
    cubes = stored(places.select(*AXES, F.inline(levels)).groupBy("level", "outer", "cube").agg(*ends), "known-cubes")

    # The search begins in all eight of the largest cubes.
    largest = F.array(*[
        F.struct(*[F.lit(i).cast("long").alias(a) for a, i in zip(AXES, (x, y, z), strict=True)])
        for x in (-1, 0) for y in (-1, 0) for z in (-1, 0)
    ])
    found = _in_space(asked.select("latitude", "longitude").distinct()).select(
        F.struct("latitude", "longitude", *AXES).alias("place"), F.explode(largest).alias("outer")
    )
    low, high = ([F.col(f"{end}_{a}") - F.col(f"place.{a}") for a in AXES] for end in ("low", "high"))
    nearest_corner = _squares([F.greatest(a, -b, F.lit(0.0)) for a, b in zip(low, high, strict=True)])
    farthest_corner = _squares([F.greatest(F.abs(a), F.abs(b)) for a, b in zip(low, high, strict=True)])
    for level in range(len(SIDES) - 1):
        found = (
            found.join(cubes.where(F.col("level") == level), "outer")
            .groupBy("place")
            .agg(F.min(farthest_corner).alias("within"), F.collect_list(F.struct(nearest_corner.alias("from"), "cube")).alias("cubes"))
            .select("place", F.explode(F.filter("cubes", lambda c: c["from"] <= F.col("within") + SLACK)).alias("near"))
            .select("place", F.col("near.cube").alias("outer"))
        )
    last = places.select(_cube(SIDES[-1]).alias("outer"), F.struct("latitude", "longitude").alias("other"), "crash")
    return (
        found.join(last, "outer")
        .groupBy("place")
        .agg(F.min(F.struct(_surface_metres("place", "other").alias("distance_m"), "crash.crash_id", "crash.county")).alias("nearest"))
        .select("place.latitude", "place.longitude", "nearest")
    )


def county_from_nearest_crash(crashes: DataFrame) -> DataFrame:
    """crash_id, county, nearest_crash_id, distance_m of every crash that has a place but no county on any row."""
    label = normalize_label("cnty_id")
    rows = crashes.select("crash_id", "latitude", "longitude", F.when(~label.isin(*NO_COUNTY), label).alias("county"))
    named = rows.where("county is not null")
    asked = _with_place(rows).join(named.select("crash_id").distinct(), "crash_id", "left_anti")
    asked = asked.select("crash_id", "latitude", "longitude").distinct()
    return (
        asked.join(nearest_known(asked, _with_place(named)), ["latitude", "longitude"])
        .groupBy("crash_id")
        .agg(F.min("nearest").alias("nearest"))
        .select("crash_id", "nearest.county", F.col("nearest.crash_id").alias("nearest_crash_id"), "nearest.distance_m")
    )
