"""Edge cases of the safety reports on small hand-made tables."""

from __future__ import annotations

from builders import charges, person, persons, unit, units

from crashframe.plans import insights


def by_key(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_charge_outcome_counts_each_person_once_per_severity(spark):
    p = persons(
        spark,
        [
            # Repeated row of one person: counted once.
            person(1, 1, 1, prsn_injry_sev_id="KILLED"),
            person(1, 1, 1, prsn_injry_sev_id="KILLED"),
            # Severity spelled differently normalises to the same label.
            person(1, 1, 2, prsn_injry_sev_id=" killed "),
            person(1, 2, 1, prsn_injry_sev_id="NOT INJURED"),
            # One person with two severities counts under each.
            person(2, 1, 1, prsn_injry_sev_id="NOT INJURED"),
            person(2, 1, 1, prsn_injry_sev_id="UNKNOWN"),
            person(3, 1, 1, prsn_injry_sev_id=None),
        ],
    )
    c = charges(
        spark,
        [
            # Two charges of one person: still one charged person.
            {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": "SPEEDING"},
            {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": "NO INSURANCE"},
            {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 1, "charge": None},
            {"crash_id": 3, "unit_nbr": 1, "prsn_nbr": 1, "charge": "DWI"},
            # A charge for a person missing from persons changes nothing.
            {"crash_id": 9, "unit_nbr": 1, "prsn_nbr": 1, "charge": "DWI"},
        ],
    )
    got = by_key(insights.charge_outcome_by_severity(p, c))
    assert got == {
        "KILLED": (2, 1, 0.5),
        "NOT INJURED": (2, 1, 0.5),
        "UNKNOWN": (1, 1, 1.0),
        None: (1, 1, 1.0),
    }


def test_charge_outcome_without_charges_is_zero_share(spark):
    p = persons(spark, [person(1, 1, 1, prsn_injry_sev_id="KILLED")])
    got = by_key(insights.charge_outcome_by_severity(p, charges(spark, [])))
    assert got == {"KILLED": (1, 0, 0.0)}


def test_unit_mix_sorts_kinds_and_ignores_blank_kinds(spark):
    u = units(
        spark,
        [
            unit(1, 1, unit_desc_id="PEDESTRIAN", death_cnt=1),
            unit(1, 2, unit_desc_id="motor vehicle", death_cnt=0),
            unit(1, 3, unit_desc_id="MOTOR VEHICLE"),
            unit(2, 1, unit_desc_id=" Motor Vehicle ", death_cnt=0),
            unit(2, 2, unit_desc_id="PEDESTRIAN"),
            unit(3, 1, unit_desc_id="", death_cnt=2),
            unit(3, 2, unit_desc_id=None),
        ],
    )
    got = by_key(insights.crash_unit_mix(u))
    assert got == {"MOTOR VEHICLE + PEDESTRIAN": (2, 1), None: (1, 1)}


def test_factor_share_counts_a_unit_once_per_factor(spark):
    u = units(
        spark,
        [
            # The same factor in two columns and on a repeated row: one unit.
            unit(1, 1, contrib_factr_1_id="SPEEDING", contrib_factr_2_id="speeding ", death_cnt=0),
            unit(1, 1, contrib_factr_p1_id="SPEEDING", death_cnt=1),
            unit(1, 2, contrib_factr_1_id="SPEEDING", contrib_factr_2_id="FATIGUED", death_cnt=0),
            unit(2, 1, contrib_factr_1_id="", contrib_factr_2_id=None, death_cnt=3),
            unit(2, 2, contrib_factr_1_id="FATIGUED", death_cnt=None),
        ],
    )
    got = by_key(insights.factor_fatality_share(u))
    assert got == {"SPEEDING": (2, 1, 0.5), "FATIGUED": (2, 0, 0.0)}


def test_seat_restraint_share_per_person_not_per_row(spark):
    p = persons(
        spark,
        [
            person(1, 1, 1, prsn_occpnt_pos_id="FRONT LEFT", prsn_rest_id="SHOULDER & LAP BELT",
                   prsn_injry_sev_id="KILLED"),
            person(1, 1, 1, prsn_occpnt_pos_id="FRONT LEFT", prsn_rest_id="SHOULDER & LAP BELT",
                   prsn_injry_sev_id="KILLED"),
            person(1, 1, 2, prsn_occpnt_pos_id="front left ", prsn_rest_id="shoulder & lap belt",
                   prsn_injry_sev_id=None),
            person(2, 1, 1, prsn_occpnt_pos_id=None, prsn_rest_id="NONE", prsn_injry_sev_id="KILLED"),
        ],
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.seat_restraint_fatality(p).collect()}
    assert got == {("FRONT LEFT", "SHOULDER & LAP BELT"): (2, 1, 0.5), (None, "NONE"): (1, 1, 1.0)}


def test_restraint_by_age_band_counts_persons_once_per_band(spark):
    p = persons(
        spark,
        [
            # Repeated row of one person: counted once.
            person(1, 1, 1, prsn_age="34", prsn_rest_id="SHOULDER & LAP BELT", prsn_injry_sev_id="KILLED"),
            person(1, 1, 1, prsn_age="34", prsn_rest_id="SHOULDER & LAP BELT", prsn_injry_sev_id="KILLED"),
            # Two restraints on one person: under each, but one person of the band.
            person(1, 2, 1, prsn_age="30", prsn_rest_id="NONE", prsn_injry_sev_id="NOT INJURED"),
            person(1, 2, 1, prsn_age="30", prsn_rest_id=" shoulder & lap belt", prsn_injry_sev_id="KILLED"),
            # NULL restraint is a group of its own, not the band total.
            person(2, 1, 1, prsn_age="39", prsn_rest_id=None, prsn_injry_sev_id=None),
            # Unknown and out-of-range ages fall in the NULL band.
            person(3, 1, 1, prsn_age="UNKNOWN", prsn_rest_id="NONE", prsn_injry_sev_id="KILLED"),
            person(3, 1, 2, prsn_age="250", prsn_rest_id="NONE", prsn_injry_sev_id=None),
        ],
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.restraint_use_by_age_band(p).collect()}
    assert got == {
        (30, "SHOULDER & LAP BELT"): (2, 2, 1.0, 2 / 3),
        (30, "NONE"): (1, 1, 1.0, 1 / 3),
        (30, None): (1, 0, 0.0, 1 / 3),
        (None, "NONE"): (2, 1, 0.5, 1.0),
    }


def test_person_factors_are_shuffled_once_per_person(spark):
    rows = [
        person(1, 1, prsn_rest_id="belt", prsn_injry_sev_id="KILLED"),
        person(1, 1, prsn_rest_id=" BELT ", prsn_injry_sev_id="NOT INJURED"),
        person(1, 1, prsn_rest_id="NONE", prsn_injry_sev_id="NOT INJURED"),
        person(2, 1, prsn_rest_id="BELT"),
    ]
    result = insights.person_factor_fatality(persons(spark, rows))
    restraints = result.where("column_name = 'prsn_rest_id'")
    assert {(r.factor_value, r.persons, r.killed) for r in restraints.collect()} == {("BELT", 2, 1), ("NONE", 1, 0)}
    helmets = result.where("column_name = 'prsn_helmet_id'").collect()
    assert [(r.factor_value, r.persons, r.killed) for r in helmets] == [(None, 2, 1)]
    # No row is multiplied by the number of columns before the shuffle.
    assert "Expand" not in result._jdf.queryExecution().sparkPlan().toString()
