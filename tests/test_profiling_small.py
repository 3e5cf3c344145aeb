"""Profiles on a tiny hand-made column with NULLs, blanks and placeholders."""

from __future__ import annotations

from builders import charges, unit, units

from crashframe.plans import profiling


def as_dict(df, key="column_name"):
    return {r[key]: r for r in df.collect()}


def test_null_missing_and_cardinality_of_one_odd_column(spark):
    values = [None, None, "", " ", "NA"]
    c = charges(spark, [{"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": v} for v in values])
    assert as_dict(profiling.null_counts(c))["charge"]["null_count"] == 2
    assert as_dict(profiling.missing_profile(c))["charge"]["missing_rows"] == 2
    assert as_dict(profiling.column_cardinality(c))["charge"]["cardinality"] == 4
    assert "charge" in as_dict(profiling.null_profile(c))
    assert "crash_id" not in as_dict(profiling.null_profile(c))


def test_type_audit_counts_whole_numbers(spark):
    c = charges(spark, [{"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "citation_nbr": v} for v in ["12", "1.5", "NR", None]])
    row = as_dict(profiling.type_audit(c))["citation_nbr"]
    assert (row["data_type"], row["integer_values"], row["other_values"]) == ("string", 1, 2)
    assert as_dict(profiling.type_audit(c))["crash_id"]["data_type"] == "bigint"


def test_duplicates_grain_and_quality(spark):
    u = units(
        spark,
        [unit(1, 1, veh_dmag_area_1_id="FRONT"), unit(1, 1, veh_dmag_area_1_id="FRONT"),
         unit(1, 1, veh_dmag_area_1_id="REAR"), unit(1, 2, veh_color_id="BLK")],
    )
    audit = profiling.duplicate_audit(u).collect()[0]
    assert (audit.total_rows, audit.distinct_rows, audit.duplicate_rows) == (4, 3, 1)
    assert [tuple(r) for r in profiling.unit_grain_check(u).collect()] == [(1, 1, 2)]
    assert profiling.unit_grain_ignoring_damage_areas(u).count() == 0
    q = profiling.table_quality(u, ["crash_id", "unit_nbr"]).collect()[0]
    assert (q.total_rows, q.duplicate_rows, q.grain_violations) == (4, 1, 1)
    assert q.null_columns[0] == "unit_desc_id" and "crash_id" not in q.null_columns
    assert "veh_color_id" in q.null_columns


def test_charge_repeat_rows_keep_citation_variants(spark):
    base = {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": None}
    c = charges(
        spark,
        [{**base, "citation_nbr": "A"}, {**base, "citation_nbr": "A"}, {**base, "citation_nbr": "B"},
         {**base, "charge": "X", "citation_nbr": "A"}],
    )
    got = sorted((r.charge, r.citation_nbr) for r in profiling.charge_repeat_rows(c).collect())
    assert got == [(None, "A"), (None, "B")]
