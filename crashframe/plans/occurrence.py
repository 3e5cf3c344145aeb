"""When and where crashes happen: week profile, hot spots, follow-up crashes, delays to death.

``crashes`` may name a crash several times, with a corrected time or place.
Where one time is asked for, it is the earliest.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import any_of, clock_minute, contains_ci, equals_ci, normalize_label
from crashframe.schema import PERSON_KEY

EARTH_METRES = 6_371_000.0
#: Map cells per degree.
CELLS_PER_DEGREE = 100
DAY_MINUTES = 24 * 60
MINUTE_MICROS = 60_000_000


def crash_week_profile(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and alcohol-related crashes per weekday (Monday is 1) and hour.

    Crashes without a time form one row.  Both tables meet in one aggregate per
    crash, so a crash with very many units is combined before the shuffle.
    """
    no = F.lit(False)
    alcohol = any_of(contains_ci(c, "ALCOHOL") for c in ("contrib_factr_1_id", "contrib_factr_2_id"))
    reports = crashes.select("crash_id", "crash_time", no.alias("fatal"), no.alias("alcohol")).union(
        units.select("crash_id", F.lit(None).cast("timestamp_ntz"), F.col("death_cnt") > 0, alcohol)
    )
    each = reports.groupBy("crash_id").agg(
        F.min("crash_time").alias("time"), F.max("fatal").alias("fatal"), F.max("alcohol").alias("alcohol")
    )
    return each.groupBy((F.weekday("time") + 1).alias("weekday"), F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if("fatal").alias("fatal_crashes"),
        F.count_if("alcohol").alias("alcohol_crashes"),
    )


def responder_delay_hours(crashes: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Deaths and mean hours from crash to death, by crash hour and presence of an emergency vehicle.

    A death is known by its clock time only, so it is taken to follow the crash
    within a day; of several clock times of a person the earliest after the crash counts.
    """
    reports = persons.select(
        *PERSON_KEY, equals_ci("prsn_injry_sev_id", "KILLED").alias("killed"), clock_minute("prsn_death_time").alias("clock")
    )
    dead = (
        reports.where("killed or clock is not null")
        .groupBy(*PERSON_KEY)
        .agg(F.max("killed").alias("killed"), F.collect_set("clock").alias("clocks"))
        .where("killed")
    )
    times = crashes.groupBy("crash_id").agg(F.min("crash_time").alias("time"))
    responders = (
        units.where(normalize_label("emer_respndr_fl") == "Y").select("crash_id", F.lit(True).alias("responder")).distinct()
    )
    minute = F.hour("time") * 60 + F.minute("time")
    delay = F.array_min(F.transform("clocks", lambda clock: F.pmod(clock - minute, F.lit(DAY_MINUTES))))
    return (
        dead.join(times, "crash_id", "left")
        .join(responders, "crash_id", "left")
        .groupBy(F.hour("time").alias("crash_hour"), F.coalesce("responder", F.lit(False)).alias("responder_present"))
        .agg(F.count(F.lit(1)).alias("deaths"), (F.avg(delay) / 60).alias("mean_delay_hours"))
    )


def _with_place(crashes: DataFrame) -> DataFrame:
    """Rows with a possible position; 0, 0 stands for an unknown one."""
    return crashes.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    )


def crash_hotspots(crashes: DataFrame) -> DataFrame:
    """Crashes per map cell, and how far the cell and its neighbours exceed chance (Getis-Ord Gi*).

    Each cell sends its count to its neighbours, so one aggregate replaces a
    join of cells with cells.  The score is NULL where it isn't defined.
    """
    key = ["cell_lat", "cell_lon"]
    place = [F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int").alias(k) for c, k in zip(("latitude", "longitude"), key)]
    cells = (
        _with_place(crashes).select(*place, "crash_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("crashes"))
    )
    around = F.array(*[
        F.struct(
            (F.col("cell_lat") + north).alias("cell_lat"), (F.col("cell_lon") + east).alias("cell_lon"),
            F.lit(north == east == 0).alias("own"),
        )
        for north in (-1, 0, 1) for east in (-1, 0, 1)
    ])
    summed = (
        cells.select("crashes", F.inline(around))
        .groupBy(*key)
        .agg(F.max(F.when(F.col("own"), F.col("crashes"))).alias("crashes"), F.sum("crashes").alias("t"), F.count(F.lit(1)).alias("w"))
        .where("crashes is not null")
    )
    count = F.col("crashes")
    all_cells = cells.agg(
        F.struct(
            F.count(count).alias("n"), F.avg(count).alias("mean"), F.avg(count * count).alias("mean_square"),
            (F.min(count) < F.max(count)).alias("varied"),
        )
    ).scalar()
    n, mean, w = all_cells["n"], all_cells["mean"], F.col("w")
    deviation = F.sqrt(all_cells["mean_square"] - mean * mean)
    score = (F.col("t") - mean * w) / (deviation * F.sqrt((n * w - w * w) / (n - 1)))
    return summed.select(*key, "crashes", F.when(all_cells["varied"] & (w < n), F.round(score, 6)).alias("z_score"))


def _micros(time: str) -> Column:
    """Microseconds since 1970 on the local clock, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * MINUTE_MICROS + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def secondary_crashes(crashes: DataFrame, metres: float = 1000.0, minutes: int = 60) -> DataFrame:
    """Crashes that happened within ``minutes`` after another and within ``metres`` of it.

    Positions become points in space, so neither the poles nor the date line
    need care, and a distance along the surface is a length of a straight line.
    Points and times are filed in cells.  An earlier crash goes to every cell
    that its surroundings touch, a later one to its own cell only, so each
    pair meets once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = (
        _with_place(crashes).where("crash_time is not null")
        .select("crash_id", _micros("crash_time").alias("at"), *[(v * EARTH_METRES).alias(k) for k, v in axes.items()])
        .distinct()
    )
    soon = minutes * MINUTE_MICROS
    # Cell sizes: twice the time window, four times the distance.
    sizes = {"at": 2 * soon, "x": 4 * metres, "y": 4 * metres, "z": 4 * metres}
    reach = {"at": (0, soon), "x": (-metres, metres), "y": (-metres, metres), "z": (-metres, metres)}
    later, earlier = spots, spots.withColumnsRenamed({c: f"first_{c}" for c in spots.columns})
    for c, size in sizes.items():
        low, high = (F.floor((F.col(f"first_{c}") + step) / size) for step in reach[c])
        later = later.withColumn(f"cell_{c}", F.floor(F.col(c) / size))
        earlier = earlier.withColumn(f"cell_{c}", F.explode(F.sequence(low, high)))
    after = F.col("at") - F.col("first_at")
    straight = sum((F.col(c) - F.col(f"first_{c}")) * (F.col(c) - F.col(f"first_{c}")) for c in axes)
    longest = 2 * EARTH_METRES * sin(metres / (2 * EARTH_METRES))
    return (
        later.join(earlier, [f"cell_{c}" for c in sizes])
        .where((F.col("crash_id") != F.col("first_crash_id")) & (after > 0) & (after <= soon) & (straight <= longest**2))
        .groupBy("crash_id")
        .agg(F.min(F.struct(after.alias("after"), F.col("first_crash_id").alias("id"))).alias("first"))
        .select("crash_id", F.col("first.id").alias("primary_crash_id"), (F.col("first.after") / MINUTE_MICROS).alias("minutes_after"))
    )
