"""Approximate reports against exact answers, and the risk model's quality."""

from __future__ import annotations

import math

import duckdb
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashframe import jobs
from crashframe.functions.expressions import normalize_label
from crashframe.sources.tables import read_table

TRIM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def exact(sql):
    return duckdb.sql(sql).fetchall()


def test_distinct_crash_estimates_within_five_percent(spark, sf001):
    truth = dict(
        exact(
            f"SELECT {TRIM.format(c='drvr_lic_state_id')}, count(DISTINCT crash_id) "
            f"FROM read_parquet('{sf001}/persons.parquet') GROUP BY 1"
        )
    )
    got = {r.licence_state: r.crashes_estimate for r in jobs.approx_crashes_per_licence_state(spark, sf001).collect()}
    assert set(got) == set(truth)
    for state, n in truth.items():
        assert abs(got[state] - n) <= 0.05 * n, state


def test_distinct_vin_estimates_within_five_percent(spark, sf001):
    truth = dict(
        exact(
            f"""SELECT veh_lic_state_id, count(DISTINCT v) FROM (
                  SELECT veh_lic_state_id, {TRIM.format(c='vin')} AS v FROM read_parquet('{sf001}/units.parquet'))
                WHERE regexp_full_match(v, '[A-Z0-9]{{17}}') AND regexp_matches(v, '[A-Z]') GROUP BY 1"""
        )
    )
    got = {r.veh_lic_state_id: r.vins_estimate for r in jobs.approx_distinct_vins_per_state(spark, sf001).collect()}
    assert set(got) == set(truth)
    for state, n in truth.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_top_charge_shares(spark, sf001):
    norm = "upper(regexp_replace(regexp_replace(charge, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g'))"
    rows = exact(
        f"""SELECT c, count(*) * 1.0 / sum(count(*)) OVER () FROM (
              SELECT {norm} AS c FROM read_parquet('{sf001}/charges.parquet')) WHERE c IS NOT NULL AND c <> ''
            GROUP BY c"""
    )
    truth = dict(rows)
    got = {r.charge: r.share for r in jobs.approx_top_charges(spark, sf001).collect()}
    assert {c for c, s in truth.items() if s >= 0.02} <= set(got)
    assert all(truth[c] >= 0.01 and abs(truth[c] - s) <= 0.005 for c, s in got.items())


def test_age_quartiles_within_rank_tolerance(spark, sf001):
    rows = exact(
        f"""SELECT {TRIM.format(c='prsn_injry_sev_id')} AS sev, list(CAST(prsn_age AS INTEGER) ORDER BY CAST(prsn_age AS INTEGER))
            FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_age, prsn_injry_sev_id FROM read_parquet('{sf001}/persons.parquet'))
            WHERE regexp_full_match(prsn_age, '[0-9]+') AND CAST(prsn_age AS INTEGER) BETWEEN 0 AND 110
            GROUP BY 1"""
    )
    got = {r.severity: (r.p25, r.p50, r.p75) for r in jobs.approx_age_quartiles(spark, sf001).collect()}
    assert set(got) == {sev for sev, _ in rows}
    for sev, ages in rows:
        n = len(ages)
        for q, value in zip((0.25, 0.5, 0.75), got[sev]):
            pos = math.ceil(q * n)
            window = ages[max(0, pos - 1 - math.floor(0.01 * n)): pos + math.floor(0.01 * n)]
            assert value in window, (sev, q)


def test_risk_scores_rank_deaths_above_survivors(spark, data_root):
    sf = f"{data_root}/sf0.1"
    scores = jobs.fatality_risk_scores(spark, sf)
    persons = read_table(spark, sf, "persons")
    labels = persons.groupBy("crash_id", "unit_nbr", "prsn_nbr").agg(
        F.max(F.coalesce(normalize_label("prsn_injry_sev_id") == "KILLED", F.lit(False))).cast("double").alias("label")
    )
    scored = scores.join(labels, ["crash_id", "unit_nbr", "prsn_nbr"]).cache()
    assert scored.where(F.col("crash_id") % 2 == 0).count() == 0
    assert scored.count() == scores.count() == labels.where(F.col("crash_id") % 2 != 0).count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    deaths = scored.where("label = 1").count()
    assert deaths >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    scored.unpersist()


def test_risk_scores_repeat(spark, sf0001):
    first = {tuple(r[:3]): r.risk for r in jobs.fatality_risk_scores(spark, sf0001).collect()}
    second = {tuple(r[:3]): r.risk for r in jobs.fatality_risk_scores(spark, sf0001).collect()}
    assert first.keys() == second.keys()
    assert all(abs(first[k] - second[k]) < 1e-9 for k in first)
