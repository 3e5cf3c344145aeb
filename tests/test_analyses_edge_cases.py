"""Edge cases of the ten analyses on small hand-made tables."""

from __future__ import annotations

from builders import charges, damages, person, persons, unit, units

from crashframe.plans import analyses


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatalities_count_upper_cased_males_only(spark):
    p = persons(
        spark,
        [
            person(1, 1, prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"),
            person(1, 2, prsn_gndr_id="Male", prsn_injry_sev_id="killed"),
            person(1, 3, prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"),
            person(2, 1, prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"),
            person(2, 1, prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"),
            person(2, 2, prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"),
            person(2, 3, prsn_gndr_id="FEMALE", prsn_injry_sev_id="KILLED"),
            person(3, 1, prsn_gndr_id=" MALE", prsn_injry_sev_id="KILLED"),
            person(3, 2, prsn_gndr_id=None, prsn_injry_sev_id="KILLED"),
        ],
    )
    assert rows(analyses.male_fatality_crashes(p)) == [(1, 3)]


def test_two_wheelers_one_row_per_unit_and_style(spark):
    u = units(
        spark,
        [
            unit(1, 1, veh_body_styl_id="POLICE MOTORCYCLE", veh_dmag_area_1_id="FRONT"),
            unit(1, 1, veh_body_styl_id="POLICE MOTORCYCLE", veh_dmag_area_1_id="REAR"),
            unit(1, 2, veh_body_styl_id="Motorcycle"),
            unit(1, 3, veh_body_styl_id=None),
            unit(1, 4, veh_body_styl_id="PICKUP"),
        ],
    )
    assert sorted(rows(analyses.two_wheeler_units(u))) == [(1, 1, "POLICE MOTORCYCLE"), (1, 2, "Motorcycle")]


def test_fatal_no_airbag_counts_only_the_dead_drivers_own_car(spark):
    dead = dict(prsn_type_id="DRIVER", prsn_airbag_id="NOT DEPLOYED", prsn_injry_sev_id="KILLED")
    u = units(
        spark,
        [
            unit(1, 1, veh_body_styl_id="PICKUP", veh_make_id="FORD"),
            unit(1, 2, veh_body_styl_id="PASSENGER CAR, 4-DOOR", veh_make_id="KIA"),
        ]
        + [unit(10 + i, 1, veh_body_styl_id="POLICE CAR/TRUCK", veh_make_id=m) for i, m in enumerate("FEDCBA")],
    )
    p = persons(spark, [person(1, 1, **dead)] + [person(10 + i, 1, **dead) for i in range(6)])
    assert rows(analyses.top_makes_fatal_no_airbag(u, p)) == [("A",), ("B",), ("C",), ("D",), ("E",)]


def test_hit_and_run_flag_is_exact_and_pairs_every_licensed_driver(spark):
    u = units(
        spark,
        [unit(1, 1, veh_hnr_fl="Y"), unit(2, 1, veh_hnr_fl="y"), unit(3, 1, veh_hnr_fl=None)],
    )
    lic = dict(prsn_type_id="DRIVER", drvr_lic_type_id="DRIVER LICENSE")
    p = persons(spark, [person(1, 1, 1, **lic), person(1, 1, 2, **lic), person(2, 1, **lic), person(3, 1, **lic)])
    result = analyses.licensed_hit_and_run(u, p)
    assert result.columns == ["crash_id", "unit_nbr", "veh_hnr_fl", "prsn_nbr", "prsn_type_id", "drvr_lic_type_id"]
    assert sorted(r[3] for r in rows(result)) == [1, 2]


def test_no_female_state_drops_whole_crashes_and_counts_once(spark):
    p = persons(
        spark,
        [
            person(1, 1, prsn_gndr_id="MALE", drvr_lic_state_id="Texas"),
            person(1, 2, prsn_gndr_id="Female", drvr_lic_state_id="Texas"),
            person(2, 1, prsn_gndr_id="MALE", drvr_lic_state_id="Oklahoma"),
            person(2, 2, prsn_gndr_id="MALE", drvr_lic_state_id="Oklahoma"),
            person(3, 1, prsn_gndr_id="UNKNOWN", drvr_lic_state_id="Texas"),
        ],
    )
    assert rows(analyses.top_state_no_female(p)) == [("Oklahoma",)]


def test_casualty_rank_sums_ignore_nulls_and_rank_null_totals_last(spark):
    u = units(
        spark,
        [
            unit(1, 1, veh_make_id="A", tot_injry_cnt=2, death_cnt=None),
            unit(1, 2, veh_make_id="A", tot_injry_cnt=1, death_cnt=1),
            unit(2, 1, veh_make_id="B", tot_injry_cnt=9, death_cnt=0),
            unit(2, 2, veh_make_id="C", tot_injry_cnt=8, death_cnt=0),
            unit(3, 1, veh_make_id="D", tot_injry_cnt=1, death_cnt=0),
            unit(3, 2, veh_make_id="E", tot_injry_cnt=50, death_cnt=None),
        ],
    )
    assert rows(analyses.makes_by_casualty_rank(u)) == [("A", 4), ("D", 1), ("E", None)]
    only_two = units(spark, [unit(1, 1, veh_make_id="A", tot_injry_cnt=1, death_cnt=0), unit(1, 2, veh_make_id="B", tot_injry_cnt=1, death_cnt=0)])
    assert rows(analyses.makes_by_casualty_rank(only_two)) == []


def test_top_ethnicity_orders_by_count_and_keeps_one_space_other(spark):
    u = units(
        spark,
        [unit(1, i, veh_body_styl_id="VAN") for i in range(1, 4)]
        + [unit(2, 1, veh_body_styl_id="OTHER (EXPLAIN IN NARRATIVE)"), unit(2, 2, veh_body_styl_id="OTHER  (EXPLAIN IN NARRATIVE)")],
    )
    p = persons(
        spark,
        [person(1, 1, prsn_ethnicity_id="ASIAN"), person(1, 2, prsn_ethnicity_id="WHITE"), person(1, 3, prsn_ethnicity_id="WHITE"),
         person(2, 1, prsn_ethnicity_id="BLACK"), person(2, 2, prsn_ethnicity_id="BLACK")],
    )
    assert sorted(rows(analyses.top_ethnicity_by_body_style(u, p))) == [
        ("OTHER (EXPLAIN IN NARRATIVE)", "BLACK"),
        ("VAN", "WHITE"),
    ]


def test_alcohol_zips_count_crashes_and_skip_third_factor(spark):
    u = units(
        spark,
        [
            unit(1, 1, contrib_factr_1_id="UNDER INFLUENCE - ALCOHOL"),
            unit(1, 2, contrib_factr_1_id=None, contrib_factr_2_id="had been drinking alcohol"),
            unit(2, 1, contrib_factr_p1_id="UNDER INFLUENCE - ALCOHOL"),
        ],
    )
    p = persons(spark, [person(1, 1, drvr_zip="76010"), person(1, 2, drvr_zip="76010"), person(2, 1, drvr_zip="76010")])
    assert rows(analyses.top_alcohol_zips(u, p)) == [("76010", 1)]


def test_insured_severe_needs_same_row_and_case_sensitive_none(spark):
    u = units(
        spark,
        [
            unit(1, 1, veh_dmag_scl_1_id="INVALID VALUE", veh_dmag_scl_2_id="DAMAGED 5", fin_resp_type_id="Liability Insurance"),
            unit(2, 1, veh_dmag_scl_1_id="DAMAGED 6", fin_resp_type_id="LIABILITY INSURANCE"),
            unit(3, 1, veh_dmag_scl_1_id="DAMAGED 7 HIGHEST", fin_resp_type_id="SURETY BOND"),
            unit(3, 2, veh_dmag_scl_1_id="DAMAGED 1", fin_resp_type_id="INSURANCE"),
            unit(4, 1, veh_dmag_scl_1_id="DAMAGED 6", fin_resp_type_id="INSURANCE"),
        ],
    )
    d = damages(
        spark,
        [
            {"crash_id": 1, "damaged_property": "NONE"},
            {"crash_id": 1, "damaged_property": "FENCE"},
            {"crash_id": 2, "damaged_property": "none"},
            {"crash_id": 3, "damaged_property": "NONE"},
        ],
    )
    assert rows(analyses.insured_severe_no_property(u, d)) == [(1,)]


def test_speeding_counts_charges_not_vehicles(spark):
    u = units(spark, [unit(1, 1, veh_color_id="BLK", veh_lic_state_id="TX", veh_make_id="FORD")])
    p = persons(spark, [person(1, 1, drvr_lic_type_id="driver license")])
    c = charges(
        spark,
        [
            {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": "SPEEDING", "citation_nbr": "1"},
            {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": "SPEEDING", "citation_nbr": "2"},
            {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "charge": "Unsafe Speed", "citation_nbr": None},
        ],
    )
    assert rows(analyses.top_speeding_makes(u, p, c)) == [("FORD", 2)]
    occupational = persons(spark, [person(1, 1, drvr_lic_type_id="OCCUPATIONAL")])
    assert rows(analyses.top_speeding_makes(u, occupational, c)) == []


def test_speeding_keeps_only_common_colours(spark):
    colours = [f"C{i:02d}" for i in range(11)]
    u = units(
        spark,
        [unit(100 + i, j, veh_color_id=c, veh_lic_state_id="TX", veh_make_id=c) for i, c in enumerate(colours) for j in range(11 - i)],
    )
    p = persons(spark, [person(100 + i, 1, drvr_lic_type_id="DRIVER LICENSE") for i in range(11)])
    c = charges(spark, [{"crash_id": 100 + i, "unit_nbr": 1, "prsn_nbr": 1, "charge": "SPEEDING"} for i in range(11)])
    counted = {r[0] for r in analyses._speeding_make_counts(u, p, c).collect()}
    assert "C10" not in counted and len(counted) == 10
