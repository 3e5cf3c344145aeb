"""Misread VINs, vehicles per period, factor combinations, matched drivers and profile upkeep."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from builders import empty, person, persons, table, unit, units
from duckdb_compare import assert_same_rows, duckdb_result

from crashframe import jobs
from crashframe.operators.fuzzy import within_one_edit
from crashframe.plans import factors, matching, upkeep, vehicles
from crashframe.plans.insights import make_casualty_profile
from crashframe.sources.tables import read_table


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_within_one_edit(spark):
    rng = random.Random(1)
    left, right = ({"".join(rng.choices("ab1", k=rng.randint(0, 5))) for _ in range(90)} for _ in range(2))
    frames = [spark.createDataFrame([(t,) for t in [*texts, None, "ab"]], f"{name} string") for texts, name in ((left, "l"), (right, "r"))]
    got = [tuple(r) for r in within_one_edit(*frames, "l", "r").collect()]
    assert sorted(got) == sorted((a, b) for a in left | {"ab"} for b in right | {"ab"} if _edits(a, b) <= 1)


def test_readings_find_their_vehicle_once(spark):
    # Made-up VINs.
    known = units(spark, [unit(1, 1, vin=" 1hgcm82633a004352"), unit(2, 1, vin="1HGCM82633A004352"), unit(3, 1, vin="UNKNOWN"), unit(4, 1)])
    readings = spark.createDataFrame([(9, 1, "1HGCM82633A00435"), (9, 1, "1HGCM82633A00435"), (9, 2, "1HGCM8263OAO04352"), (9, 3, None)],
                                     "crash_id long, unit_nbr int, reading string")
    got = vehicles.misread_vins(readings, vehicles.known_vins(known)).collect()
    assert [tuple(r) for r in got] == [(9, 1, "1HGCM82633A00435", "1HGCM82633A004352")]


def test_vehicles_of_any_period_are_close_to_the_exact_count(spark, sf001):
    exact = duckdb_result(
        """
        WITH days AS (SELECT crash_id, CAST(min(crash_time) AS DATE) AS day FROM crashes WHERE crash_time IS NOT NULL GROUP BY 1),
        seen AS (
            SELECT DISTINCT day, upper(trim(vin, E' \\t\\n\\r\\f\\x0B')) AS vin FROM units JOIN days USING (crash_id)
            WHERE regexp_full_match(upper(trim(vin, E' \\t\\n\\r\\f\\x0B')), '[A-Z0-9]{17}') AND regexp_matches(upper(vin), '[A-Z]')
        )
        SELECT a.day AS last_day, count(DISTINCT b.vin) AS n
        FROM (SELECT DISTINCT day FROM seen) a JOIN seen b ON b.day BETWEEN a.day - 27 AND a.day GROUP BY 1
        """, sf001)
    exact = {str(day)[:10]: n for day, n in zip(exact.last_day, exact.n)}
    got = {str(r.last_day): r.vehicles_estimate for r in jobs.vehicles_any_period(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_combinations_match_a_count_of_all_subsets(spark, sf001):
    people = [tuple(r) for r in factors.person_factors(read_table(spark, sf001, "persons"), read_table(spark, sf001, "units")).collect()]
    dead = [f for killed, f in people if killed]
    subsets = Counter(s for f in dead for k in range(2, len(f) + 1) for s in combinations(f, k))
    least = max(1, -(-len(dead) // 20))
    want = {s: n for s, n in subsets.items() if n >= least}
    everyone = Counter(frozenset(f) for _, f in people)
    got = {tuple(r.factors): (r.persons, r.killed, r.killed_share) for r in jobs.fatal_factor_combinations(spark, sf001).collect()}
    assert len(want) > 20 and {s: v[1] for s, v in got.items()} == want
    for s, (number, killed, share) in got.items():
        assert number == sum(n for f, n in everyone.items() if f.issuperset(s)) and share == killed / number


def test_combinations_of_few_or_no_deaths(spark):
    rows = [person(1, 1, prsn_injry_sev_id=" killed", prsn_rest_id="none", prsn_airbag_id="NA"), person(2, 1, prsn_rest_id="NONE")]
    reports = units(spark, [unit(1, 1, contrib_factr_1_id="Speed "), unit(1, 1, contrib_factr_2_id="SPEED"), unit(2, 1)])
    got = factors.fatal_factor_combinations(persons(spark, rows * 2), reports).collect()
    assert [tuple(r) for r in got] == [(["factor=SPEED", "prsn_rest_id=NONE"], 1, 1, 1.0)]
    assert factors.fatal_factor_combinations(persons(spark, rows[1:]), reports).collect() == []
    assert factors.fatal_factor_combinations(empty(spark, "persons"), empty(spark, "units")).collect() == []


def test_as_many_drivers_as_possible_are_matched_with_their_like(spark, sf001):
    reports = (read_table(spark, sf001, "persons"), read_table(spark, sf001, "units"))
    traits = {tuple(r)[:3]: tuple(r)[5:] for r in matching.belted_and_unbelted_drivers(*reports).collect()}
    rows = jobs.belt_effect_matches(spark, sf001).collect()
    assert len(rows) == len(traits) > 1000
    pairs, alone = defaultdict(list), defaultdict(set)
    for r in rows:
        if r.match_id is None:
            alone[traits[tuple(r)[:3]]].add(r.belted)
        else:
            pairs[r.match_id].append(r)
    assert all(len(kinds) == 1 for kinds in alone.values()) and len(pairs) > 100
    for one, other in pairs.values():
        assert one.belted != other.belted and traits[tuple(one)[:3]] == traits[tuple(other)[:3]]
    report = matching.matched_death_shares(spark.createDataFrame(rows)).first()
    killed = {b: sum(r.killed for p in pairs.values() for r in p if r.belted == b) / len(pairs) for b in (True, False)}
    assert report.pairs == len(pairs) and abs(report.difference - killed[False] + killed[True]) < 1e-12


def test_profile_follows_corrections_and_ignores_repeated_deliveries(spark, sf0001, scratch):
    current = read_table(spark, sf0001, "units")
    folder = os.path.join(scratch, "profile")
    upkeep.start_profile(current, folder)
    for delivery, divisor in (("a", 3), ("b", 5), ("b", 5)):
        touched = current.where(f"crash_id % {divisor} = 0")
        corrected = touched.where("crash_id % 2 = 0").replace({"FORD": "Other"}, subset=["veh_make_id"])
        upkeep.record_delivery(spark, folder, delivery, touched, corrected)
        current = current.where(f"crash_id % {divisor} <> 0").union(corrected)
    assert_same_rows(upkeep.current_profile(spark, folder).toPandas(), make_casualty_profile(current).toPandas())
    changes = spark.read.parquet(f"{folder}/delivery=a").where("veh_make_id = 'FORD'").first()
    assert changes.units < 0 and changes.crashes < 0


def test_late_crashes_and_units_still_meet_after_a_restart(spark, scratch):
    from crashframe.streaming import pipelines

    inbox = {name: os.path.join(scratch, name) for name in ("units", "crashes")}
    result, ck = os.path.join(scratch, "located"), os.path.join(scratch, "ck")
    counts, counts_ck = os.path.join(scratch, "counts"), os.path.join(scratch, "counts-ck")
    noon = datetime(2020, 1, 1, 12, 30)
    arrivals = [
        ([unit(1, 1), unit(2, 1), unit(2, 1)], [{"crash_id": 2, "crash_time": noon, "cnty_id": " travis"}, {"crash_id": 4, "crash_time": noon}]),
        ([unit(3, 1), unit(2, 2), unit(2, 1)], [{"crash_id": 1, "cnty_id": "NA"}, {"crash_id": 2, "crash_time": noon, "cnty_id": " travis"},
                                                {"crash_id": 2, "crash_time": noon + timedelta(hours=1), "cnty_id": "TRAVIS"}]),
    ]
    for new_units, new_crashes in arrivals:
        units(spark, new_units).write.mode("append").parquet(inbox["units"])
        table(spark, "crashes", new_crashes).write.mode("append").parquet(inbox["crashes"])
        pipelines.locate_units(spark, inbox["units"], inbox["crashes"], result, ck).awaitTermination()
        pipelines.county_days(spark, inbox["crashes"], counts, counts_ck).awaitTermination()
    got = sorted((r.crash_id, r.unit_nbr, str(r.crash_time), r.cnty_id) for r in spark.read.parquet(result).collect())
    later = str(noon + timedelta(hours=1))
    assert got == [(1, 1, "None", "NA"), *sorted((2, n, t, c) for n in (1, 2) for t, c in ((str(noon), " travis"), (later, "TRAVIS")))]
    windows = spark.read.parquet(counts).collect()
    assert Counter(r.county for r in windows) == {"TRAVIS": 25, None: 24} and {r.crashes for r in windows} == {1}


def test_places_are_kept_once_for_ordinary_crashes_and_reach_all_units_of_a_bulk_crash(spark, scratch):
    from crashframe.streaming import pipelines

    sources = {name: os.path.join(scratch, name) for name in ("units", "crashes")}
    rows = [unit(1, n) for n in range(0, 3000, 500)] + [unit(c, 1) for c in range(2, 102)]
    units(spark, rows).write.parquet(sources["units"])
    table(spark, "crashes", [{"crash_id": c, "cnty_id": "TRAVIS"} for c in range(1, 102)]).write.parquet(sources["crashes"])
    result = os.path.join(scratch, "located")
    query = pipelines.locate_units(spark, sources["units"], sources["crashes"], result, os.path.join(scratch, "ck"))
    query.awaitTermination()
    got = sorted((r.crash_id, r.unit_nbr) for r in spark.read.parquet(result).collect())
    assert got == sorted((r["crash_id"], r["unit_nbr"]) for r in rows)
    kept = max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress)
    assert len(rows) < kept < 10 * len(rows)
