"""Times and places of crashes on hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from crashframe.plans import occurrence
from crashframe.schema import CRASHES

NOON = datetime(2024, 3, 31, 12)


def crashes(spark, *rows):
    """(crash_id, minutes after noon or None, latitude, longitude)."""
    return spark.createDataFrame(
        [(i, None if m is None else NOON + timedelta(minutes=m), None, lat, lon) for i, m, lat, lon in rows], CRASHES
    )


def test_crashes_follow_others_across_the_date_line_and_at_a_pole(spark):
    table = crashes(
        spark,
        (1, 0, 10.0, 179.999), (2, 60, 10.0, -179.999), (3, 60.5, 10.0, 179.999),  # 2 follows 1; 3 follows 2 only
        (4, 0, 89.999, 0.0), (5, 0.5, 89.999, 180.0),
        (6, 0, 50.0, 8.0), (7, 5, 50.02, 8.0), (8, 0, 50.0, 8.0),  # too far; same time
        (9, 0, 0.0, 0.0), (10, 5, 0.0, 0.0), (11, None, 50.0, 8.0), (12, 5, None, None), (12, 5, None, None),
    )
    got = {(r.crash_id, r.primary_crash_id, r.minutes_after) for r in occurrence.secondary_crashes(table).collect()}
    assert got == {(2, 1, 60.0), (3, 2, 0.5), (5, 4, 0.5)}
    assert occurrence.secondary_crashes(table.limit(0)).collect() == []


def test_hot_spot_scores_need_cells_that_differ(spark):
    one = [(1, 0, 50.0, 8.0), (1, 5, 50.0, 8.0)]
    assert [tuple(r) for r in occurrence.crash_hotspots(crashes(spark, *one)).collect()] == [(5000, 800, 1, None)]
    even = one + [(2, 0, 60.0, 8.0)]
    assert {r.z_score for r in occurrence.crash_hotspots(crashes(spark, *even)).collect()} == {None}
    uneven = {r.cell_lat: r.z_score for r in occurrence.crash_hotspots(crashes(spark, *even, (3, 0, 60.0, 8.0))).collect()}
    assert uneven == {5000: -1.0, 6000: 1.0}
    assert occurrence.crash_hotspots(crashes(spark)).collect() == []
