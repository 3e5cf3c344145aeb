"""Merged unit records, publishable persons, counties from near crashes and the stored warehouse.  All rows are made up."""

from __future__ import annotations

from collections import Counter
from functools import partial

import builders as b
from crashframe.plans import counties, publication, records, warehouse
from crashframe.schema import CRASHES, STORED_SCHEMAS
from crashframe.sources.tables import read_table


def test_unit_reports_are_merged(spark):
    table = b.units(spark, [
        b.unit(1, 1, vin="A", veh_color_id="RED", veh_dmag_area_1_id="10", veh_dmag_area_2_id="NA", death_cnt=0),
        b.unit(1, 1, vin="A", veh_color_id=None, veh_dmag_area_1_id="2", veh_dmag_area_2_id="10", death_cnt=1),
        b.unit(1, 1, vin="A", veh_color_id=None, veh_dmag_area_1_id="2", veh_dmag_area_2_id="10", death_cnt=1),
        b.unit(1, 2, veh_dmag_area_1_id="", veh_dmag_area_2_id=None),
    ])
    first, second = records.unit_master_records(table).orderBy("unit_nbr").collect()
    assert (first.damage_areas, first.conflicts) == (["10", "2"], ["veh_color_id", "death_cnt"])
    assert (first.vin, first.veh_color_id, first.death_cnt) in {("A", "RED", 0), ("A", None, 1)}
    assert (second.damage_areas, second.conflicts, second.vin) == ([], [], None)
    assert records.unit_master_records(table.limit(0)).collect() == []


def test_unit_records_equal_a_plain_merge(spark, sf0001):
    table = read_table(spark, sf0001, "units")
    areas = ("veh_dmag_area_1_id", "veh_dmag_area_2_id")
    kept = [c for c in table.columns if c not in ("crash_id", "unit_nbr", *areas)]
    reports: dict[tuple, list] = {}
    for row in table.collect():
        reports.setdefault((row.crash_id, row.unit_nbr), []).append(row)
    got = records.unit_master_records(table).collect()
    assert len(got) == len(reports)
    for row in got:
        rows = reports[row.crash_id, row.unit_nbr]
        assert row.damage_areas == sorted({r[a] for r in rows for a in areas} - {None, "", "NA"})
        assert row.conflicts == [c for c in kept if len({r[c] for r in rows}) > 1]
        assert tuple(row[c] for c in kept) in {tuple(r[c] for c in kept) for r in rows}


def test_rare_persons_are_published_coarser_or_not_at_all(spark):
    def people(start, count, age, gender, zip_code):
        return [
            b.person(start + i, 1, prsn_age=age, prsn_gndr_id=gender, drvr_zip=zip_code, prsn_injry_sev_id="killed ")
            for i in range(count)
        ]

    rows = (
        people(100, 10, "34", "male", "75001") + people(200, 9, "34", "MALE", "75002-1234") + people(300, 1, "39", "Male", "75003")
        + people(400, 9, "51", "FEMALE", "10000") + people(500, 1, "50", "FEMALE", None) + people(600, 5, "70", "FEMALE", "1")
        + people(700, 5, "x", "FEMALE", "75001") + people(800, 9, "20", None, "75001")
    )
    groups = publication.public_groups(publication.person_groups(b.persons(spark, rows + rows[:5])))
    got = Counter((r.age_band, r.gender, r.zip, r.severity) for r in publication.public_rows(groups).collect())
    assert got == {
        (30, "MALE", "75001", "KILLED"): 10, (30, "MALE", "750", "KILLED"): 10,
        (50, "FEMALE", None, "KILLED"): 10, (None, "FEMALE", None, "KILLED"): 10,
    }
    assert tuple(publication.left_out(groups).first()) == (40, 9)


def test_large_groups_are_written_in_blocks(spark):
    group = "age_band int, gender string, zip string, severity string, persons long, published boolean"
    rows = [(30, "MALE", None, None, 3 * publication.BLOCK + 1, True), (40, "MALE", None, None, publication.BLOCK, True), (50, None, None, None, 9, False)]
    got = publication.public_rows(spark.createDataFrame(rows, group)).groupBy("age_band").count().collect()
    assert {tuple(r) for r in got} == {(30, rows[0][4]), (40, publication.BLOCK)}


def test_counties_come_from_the_nearest_known_crash(spark):
    table = partial(spark.createDataFrame, schema=CRASHES)
    got = counties.county_from_nearest_crash(table([
        (1, None, "travis ", 30.0, -97.0), (2, None, "HAYS", 30.0, -97.0), (3, None, "FAR", -30.0, 179.9),
        (10, None, "NA", 30.0, -97.0),  # two crashes at the same place
        (11, None, None, -30.0, -179.9), (11, None, "", 80.0, 0.0),  # across the date line; the nearer row counts
        (12, None, "unknown", 0.0, 0.0), (13, None, None, None, 5.0),  # no place
        (14, None, None, 30.0, -97.0), (14, None, "BEXAR", None, None),  # known on another row
    ])).collect()
    found = {r.crash_id: (r.county, r.nearest_crash_id, round(r.distance_m)) for r in got}
    assert found == {10: ("TRAVIS", 1, 0), 11: ("FAR", 3, 19260)}
    assert counties.county_from_nearest_crash(table([(1, None, None, 30.0, -97.0)])).collect() == []
    assert counties.county_from_nearest_crash(table([])).collect() == []


def _contents(spark, folder):
    return {
        (name, orphans): Counter(map(tuple, warehouse.warehouse_table(spark, folder, name, orphans).collect()))
        for name in STORED_SCHEMAS for orphans in (False, True)
    }


def test_a_repeated_refresh_leaves_the_same_tables(spark, scratch):
    tables = {name: b.empty(spark, name) for name in STORED_SCHEMAS}
    tables["units"] = b.units(spark, [b.unit(1, 1, veh_mod_year="2010"), b.unit(1, 1, veh_mod_year="2010"), b.unit(2, 1, veh_mod_year="UNK")])
    tables["persons"] = b.persons(spark, [b.person(1, 1, prsn_age="30"), b.person(1, 2, prsn_age="31"), b.person(1, 2, prsn_age="31")])
    tables["damages"] = b.damages(spark, [{"crash_id": 2, "damaged_property": None}] * 3 + [{"crash_id": 3}])
    warehouse.refresh_warehouse(tables, scratch)
    report = {r.table_name: tuple(r)[1:] for r in warehouse.refresh_report(spark, tables, scratch).collect()}
    assert report == {name: (0, 0, 0, 0) for name in STORED_SCHEMAS} | {
        "units": (3, 1, 0, 2), "persons": (3, 1, 1, 1), "damages": (4, 2, 1, 1),
    }
    before = _contents(spark, scratch)
    assert {r.veh_mod_year for r in warehouse.warehouse_table(spark, scratch, "units").collect()} == {2010, None}
    assert [r.prsn_age for r in warehouse.warehouse_table(spark, scratch, "persons", orphans=True).collect()] == [31]
    unreadable = spark.read.parquet(f"{scratch}/units_unreadable").collect()
    assert [(r.crash_id, r.column_name, r.raw_value) for r in unreadable] == [(2, "veh_mod_year", "UNK")]
    twice = {name: table.union(table).repartition(3) for name, table in tables.items()}
    warehouse.refresh_warehouse(twice, scratch)
    assert _contents(spark, scratch) == before
