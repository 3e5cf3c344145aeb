"""Crash linkage against a brute-force union-find, and the crash merge."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from builders import unit, units
from pyspark.sql import functions as F

from crashframe.operators.components import linked_components, min_label_components
from crashframe.plans import linkage, merge
from crashframe.plans.merge import read_crash_table, replace_crashes, write_crash_table
from crashframe.sources.tables import read_table


def brute_force_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for crash, vin in pairs:
        by_vin.setdefault(vin, set()).add(crash)
    for crashes in by_vin.values():
        crashes = sorted(crashes)
        for other in crashes[1:]:
            a, b = find(crashes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {c for crashes in by_vin.values() if len(crashes) > 1 for c in crashes}
    groups = {}
    for c in linked:
        groups.setdefault(find(c), set()).add(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_chain_of_shared_vins_forms_one_group(spark):
    # Made-up VINs: A links crashes 5-4, B links 4-3, C links 3-2; D is alone.
    vins = {"A": "AAAAAAAAAAAAAAAA1", "B": "BBBBBBBBBBBBBBBB2", "C": "CCCCCCCCCCCCCCCC3", "D": "DDDDDDDDDDDDDDDD4"}
    u = units(
        spark,
        [unit(5, 1, vin=vins["A"]), unit(4, 1, vin=vins["A"].lower()), unit(4, 2, vin=vins["B"]),
         unit(3, 1, vin=" " + vins["B"]), unit(3, 2, vin=vins["C"]), unit(2, 1, vin=vins["C"]),
         unit(9, 1, vin=vins["D"]), unit(9, 2, vin=vins["D"]), unit(8, 1, vin="00000000000000000")],
    )
    got = {r.crash_id: (r.component_id, r.component_size) for r in linkage.vehicle_linked_crashes(u).collect()}
    assert got == {2: (2, 4), 3: (2, 4), 4: (2, 4), 5: (2, 4)}


def test_linkage_matches_union_find_on_test_tables(spark, sf001):
    pairs = duckdb.sql(
        f"""SELECT DISTINCT crash_id, v FROM (
              SELECT crash_id, upper(regexp_replace(vin, '^\\s+|\\s+$', '', 'g')) AS v
              FROM read_parquet('{sf001}/units.parquet'))
            WHERE regexp_full_match(v, '[A-Z0-9]{{17}}') AND regexp_matches(v, '[A-Z]')"""
    ).fetchall()
    expected = brute_force_components(pairs)
    got = {
        r.crash_id: (r.component_id, r.component_size)
        for r in linkage.vehicle_linked_crashes(read_table(spark, sf001, "units")).collect()
    }
    assert got == expected and len(got) > 0


def test_merge_replaces_whole_crashes_and_repeats_are_no_ops(spark, scratch):
    current = units(
        spark,
        [unit(10, 1, veh_make_id="OLD"), unit(10, 1, veh_make_id="OLD"), unit(10, 2, veh_make_id="OLD"),
         unit(11, 1, veh_make_id="KEEP"), unit(11, 1, veh_make_id="KEEP")],
    )
    delivery = units(spark, [unit(10, 1, veh_make_id="NEW", veh_hnr_fl="Y"), unit(12, 1, veh_make_id="ADDED")])
    path = f"{scratch}/table"
    write_crash_table(current, path, buckets=4)
    replace_crashes(spark, path, delivery)
    once = sorted((r.crash_id, r.unit_nbr, r.veh_make_id) for r in read_crash_table(spark, path).collect())
    assert once == [(10, 1, "NEW"), (11, 1, "KEEP"), (11, 1, "KEEP"), (12, 1, "ADDED")]
    replace_crashes(spark, path, delivery)
    twice = sorted((r.crash_id, r.unit_nbr, r.veh_make_id) for r in read_crash_table(spark, path).collect())
    assert twice == once
    assert read_crash_table(spark, path).where(F.col("crash_id") == 10).first().veh_hnr_fl == "Y"


def test_next_merge_finishes_one_that_stopped_midway(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    write_crash_table(units(spark, [unit(c, 1, veh_make_id="OLD") for c in range(40)]), path, buckets=3)

    def stop_midway(spark, path, merge):
        # As when the job dies after old buckets were removed and before new ones arrived.
        os.rename(f"{path}/crash_bucket=1", f"{scratch}/removed")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "_put_in_place", stop_midway)
        with pytest.raises(RuntimeError, match="stopped"):
            replace_crashes(spark, path, units(spark, [unit(c, 1, veh_make_id="NEW") for c in range(0, 40, 2)]))
    assert read_crash_table(spark, path).count() < 40
    replace_crashes(spark, path, units(spark, [unit(1, 1, veh_make_id="LAST")]))
    found = {r.crash_id: r.veh_make_id for r in read_crash_table(spark, path).collect()}
    assert found == {c: "NEW" if c % 2 == 0 else "OLD" for c in range(40)} | {1: "LAST"}


@pytest.mark.parametrize("order", ["smallest last", "shuffled"])
def test_long_chains_settle_whatever_the_order_of_ids(spark, order):
    # Link i joins the i-th and the next crash of a chain of 300.
    ids = [*range(2, 301), 1]
    if order == "shuffled":
        random.Random(5).shuffle(ids)
    edges = [(c, i + k) for i, c in enumerate(ids) for k in (0, 1)] + [(900, "other"), (901, "other")]
    frame = spark.createDataFrame([(c, str(v)) for c, v in edges], "crash_id long, vin string")
    got = {r.crash_id: r.component_id for r in min_label_components(frame, "crash_id", "vin").collect()}
    assert got == {**dict.fromkeys(range(1, 301), 1), 900: 900, 901: 900}


def test_linked_components_match_union_find(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    expected = brute_force_components([(n, i) for i, pair in enumerate(pairs) for n in pair])
    frame = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component_id for r in linked_components(frame, "a", "b").collect()}
    assert got == {n: expected[n][0] if n in expected else n for pair in pairs for n in pair}
    assert linked_components(frame.limit(0), "a", "b").collect() == []


def test_bulk_crash_is_written_by_several_tasks(spark, scratch):
    # One task delivers all units of the crash, as a file does that holds a bulk record.
    path = os.path.join(scratch, "table")
    bulk = units(spark, [unit(7, n) for n in range(20_000)]).coalesce(1)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        write_crash_table(bulk, path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(spark.read.parquet(path).inputFiles()) > 4
    assert read_crash_table(spark, path).agg(F.count("*"), F.count_distinct("unit_nbr")).first() == (20_000, 20_000)
