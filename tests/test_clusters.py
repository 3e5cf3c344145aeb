"""Clusters of crashes against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from builders import table

from crashframe import jobs
from crashframe.plans import clusters
from crashframe.plans.clusters import crash_clusters
from crashframe.sources.tables import read_table


def all_pairs(rows):
    """The definition, applied to (crash_id, latitude, longitude) rows."""
    rows = [(i, a, o) for i, a, o in rows if None not in (a, o) and abs(a) <= 90 and abs(o) <= 180 and (a or o)]
    ids, place = np.array([r[0] for r in rows]), np.radians([r[1:] for r in rows])
    near = defaultdict(set)
    for crash, (lat, lon) in zip(ids, place, strict=True):
        h = np.sin((place[:, 0] - lat) / 2) ** 2 + math.cos(lat) * np.cos(place[:, 0]) * np.sin((place[:, 1] - lon) / 2) ** 2
        near[int(crash)].update(int(i) for i in ids[2 * 6_371_000 * np.arcsin(np.sqrt(h)) <= 100] if i != crash)
    cores = {i for i, others in near.items() if len(others) >= 4}
    cluster = {}
    for start in sorted(cores):
        waiting = [start]
        while waiting:
            crash = waiting.pop()
            if crash not in cluster:
                cluster[crash] = start
                waiting += near[crash] & cores
    out = {i: (c, True) for i, c in cluster.items()}
    return out | {i: (min(cluster[j] for j in n & cores), False) for i, n in near.items() if i not in cores and n & cores}


def found(rows):
    return {r.crash_id: (r.cluster_id, r.core) for r in rows.collect()}


def test_clusters_of_the_crashes_table(spark, sf001):
    rows = read_table(spark, sf001, "crashes").select("crash_id", "latitude", "longitude").collect()
    want = all_pairs(map(tuple, rows))
    assert found(jobs.crash_clusters(spark, sf001)) == want and len(want) > 10


@pytest.mark.parametrize("seed", range(2))
def test_crowded_places_stretches_of_road_and_odd_rows(spark, seed):
    rng = random.Random(seed)
    rows = [(n, 30 + rng.gauss(0, 0.0004), -97 + rng.gauss(0, 0.0006)) for n in range(300)]
    rows += [(1000 + n, 31.0, -97 + n * 0.0004) for n in range(60)]
    # Two crowded places whose closest crashes are just within or just beyond 100 metres.
    gap = math.degrees((100 + rng.choice([-0.01, 0.01])) / 6_371_000)
    rows += [(2000 + n, 32 + side * gap + (2 * side - 1) * rng.random() * 0.00001 * (n > 0), -97.0) for side in (0, 1) for n in range(8 * side, 8 * side + 8)]
    rows += [(3000, 30.0, -97.0), (3000, 31.0, -97.0), (3001, 0.0, 0.0), (3002, None, None), (3003, 95.0, 10.0), (5, 30.0, -97.0), (5, 30.0, -97.0)]
    rng.shuffle(rows)
    crashes = table(spark, "crashes", [{"crash_id": i, "latitude": a, "longitude": o} for i, a, o in rows])
    want = all_pairs(rows)
    assert found(crash_clusters(crashes)) == want and len(set(want.values())) > 2
    assert crash_clusters(crashes.limit(0)).collect() == []


def test_scattered_crashes_are_not_copied_to_every_cube_around_them(spark, monkeypatch):
    copies = []

    def counted(rows, *bounds):
        reaching = reach(rows, *bounds)
        copies.append((rows.count(), reaching.count()))
        return reaching

    reach = clusters._reaching
    monkeypatch.setattr(clusters, "_reaching", counted)
    rng = random.Random(3)
    crashes = table(spark, "crashes", [{"crash_id": n, "latitude": rng.uniform(-80, 80), "longitude": rng.uniform(-180, 180)} for n in range(500)])
    assert crash_clusters(crashes).collect() == []
    assert copies[0][0] == 500 and copies[0][1] < 6 * 500
