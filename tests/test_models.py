"""The models of single users: on held-out users, and on made-up populations whose parameters are known."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.models import churn, features, lifetime_value, uplift
from pulsekit.plans import jobs
from pulsekit.sources.tables import read_tables
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(tables_root(), "sf0.01")


def ranked_right(scores, labels):
    """The chance that a random 1 scores above a random 0, ties counting half."""
    scores, labels = np.array(scores), np.array(labels, bool)
    above = scores[labels][:, None] - scores[~labels][None, :]
    return (above > 0).mean() + (above == 0).mean() / 2


def test_buyers_score_higher_among_held_out_users(spark, tables_dir):
    rows = jobs.purchase_propensity_model(spark, tables_dir).collect()
    users = jobs.user_revenue(spark, tables_dir).where("signup_date is not null").select("user_id", "is_buyer").collect()
    buyers = dict(map(tuple, users))
    assert len(rows) == len(buyers) and all(0 <= r.score <= 1 and r.in_holdout == (r.user_id % 10 == 0) for r in rows)
    held = [r for r in rows if r.in_holdout]
    assert ranked_right([r.score for r in held], [buyers[r.user_id] for r in held]) >= 0.75


def test_predicted_survival_agrees_with_observed(spark, tables_dir):
    rows = [r for r in jobs.churn_risk_model(spark, tables_dir).collect() if r.in_holdout]
    t = read_tables(spark, tables_dir)
    seen = churn.observed_survival(churn.followed_users(t.app_users, t.app_events).where("user_id % 10 = 0")).collect()
    predicted = np.mean([r.survival for r in rows], axis=0)
    assert [r.week for r in seen] == [2, 3, 4, 5, 6]
    assert np.abs(predicted - [r.survival for r in seen]).max() < 0.05
    assert all(abs(r.churn_risk + r.survival[0] - 1) < 1e-9 and r.survival == sorted(r.survival, reverse=True) for r in rows)


def test_survival_counts_users_only_while_they_are_followed(spark):
    # Two users leave after week 2, one after week 4; one is known to week 3 only, one not at all.
    users = spark.createDataFrame([(1, 2, 9), (2, 2, 9), (3, 4, 9), (4, 5, 3), (5, 2, 1)], "user_id long, last_week int, known_weeks int")
    rows = churn.observed_survival(users).collect()
    assert [(r.week, r.at_risk, r.stopped) for r in rows] == [(2, 4, 2), (3, 2, 0), (4, 1, 1)]
    assert [round(r.survival, 9) for r in rows] == [0.5, 0.5, 0.0]


def test_known_effects_are_found(spark):
    # A made-up population: the treatment adds 0.3 to the chance of those with a = 1 and nothing to the others.
    draw = np.random.default_rng(5)
    a, b, treated = (draw.integers(0, 2, 12_000).astype(float) for _ in range(3))
    bought = (draw.random(12_000) < 0.2 + 0.3 * b + 0.3 * a * treated).astype(float)
    rows = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(zip(a, b, treated, bought))], "user_id long, a double, b double, treated double, bought double")
    found = uplift.user_effects(rows, ["a", "b"], "treated", "bought").cache()
    assert found.count() == 12_000
    means = {r.a: (r.u, r.s) for r in found.groupBy("a").agg(F.avg("uplift").alias("u"), F.avg("effect_score").alias("s")).collect()}
    assert all(abs(x) < 0.04 for x in means[0.0]) and all(abs(x - 0.3) < 0.04 for x in means[1.0])
    curve = uplift.gain_curve(found, 4).orderBy("top_share").collect()
    assert curve[-1].users == 12_000 and abs(curve[-1].effect - 0.15) < 0.04 and curve[0].effect > curve[-1].effect + 0.1
    assert uplift.user_effects(rows.where("treated = 1"), ["a"], "treated", "bought").where("uplift is not null").count() == 0


def test_rates_and_values_of_simulated_buyers_are_recovered():
    draw = np.random.default_rng(6)
    days = draw.integers(20, 84, 100_000)
    counts = draw.poisson(draw.gamma(0.5, 1 / 40, 100_000) * days)
    groups = Counter(zip(counts.tolist(), days.tolist()))
    shape, scale = lifetime_value.fit_counts(*np.array(list(groups), float).T, np.array(list(groups.values()), float))
    assert abs(shape - 0.5) < 0.03 and abs(scale - 40) < 3
    charges = 1 + draw.poisson(1.5, 50_000)
    totals = draw.gamma(6 * charges, draw.gamma(4, 1 / 15, 50_000) ** -1)
    p, q, size = lifetime_value.fit_values(charges.astype(float), totals / charges, np.ones(50_000))
    assert abs(p - 6) < 0.4 and abs(q - 4) < 0.2 and abs(size - 15) < 1.5


def test_forecast_revenue_is_close_to_actual(spark, tables_dir):
    rows = jobs.ltv_forecast_model(spark, tables_dir).where("actual is not null and user_id <> 100000").toPandas()
    assert abs(rows.forecast.mean() / rows.actual.mean() - 1) < 0.15
    held = rows[rows.in_holdout]
    assert held.forecast.corr(held.actual) > 0.5 and (rows.forecast.notna()).all()


def test_models_accept_tables_without_rows(spark, tables_dir):
    t = read_tables(spark, tables_dir)
    users, events, payments = (x.limit(0) for x in (t.app_users, t.app_events, t.payments))
    assert lifetime_value.lifetime_value(users, events, payments).count() == 0
    assert churn.churn_risk(users, events).count() == 0
    assert uplift.treatment_effect_by_user(users, events, payments).count() == 0


def test_early_behaviour_is_counted_without_sorting_events(spark, capsys):
    users = spark.sql("select * from values (1L, date'2026-01-10'), (2L, date'2026-01-10'), (3L, date'2026-01-10') t(user_id, signup_date)")
    events = spark.sql("""
        select user_id, cast(at as timestamp_ntz) as event_time, event_name from values
        (1L, '2026-01-09 10:00', 'visit'), (1L, '2026-01-10 10:00', ' Signup '), (1L, '2026-01-10 11:00', 'visit'), (1L, '2026-01-12 23:59', null),
        (1L, '2026-01-13 00:00', 'purchase'), (2L, '2025-11-01 10:00', 'visit'), (2L, null, 'visit'), (null, '2026-01-10 10:00', 'visit') t(user_id, at, event_name)
    """)
    found = features.early_behaviour(users, events, 3)
    first, *others = sorted(found.collect())
    assert (round(np.expm1(first.did_visit)), round(np.expm1(first.did_signup)), first.did_purchase, first.active_days, first.last_day) == (2, 1, 0, 3, 2)
    assert [r.user_id for r in others] == [2, 3] and all(r[c] == 0 for r in others for c in features.BEHAVIOUR)
    found.explain()
    assert "Sort" not in capsys.readouterr().out


def test_chances_follow_the_model_without_building_vectors(spark, capsys):
    draw = np.random.default_rng(4)
    rows = [(float(a), float(b), float(draw.random() < 1 / (1 + np.exp(1 - a)))) for a, b in draw.normal(size=(500, 2))]
    rows = spark.createDataFrame(rows, "a double, `b c` double, label double")
    model = features.fit_chance(rows, ["a", "b c"], "label")
    scored = features.with_chance(rows, model, ["a", "b c"], "chance of 1")
    want = [r.chance[1] for r in model.transform(features.assembled(rows, ["a", "b c"])).collect()]
    assert np.allclose([r["chance of 1"] for r in scored.collect()], want, rtol=1e-12)
    scored.explain()
    assert "UDF" not in capsys.readouterr().out


def test_users_are_spread_over_all_partitions_however_small(spark, tables_dir):
    t = read_tables(spark, tables_dir)
    found = features.early_behaviour(features.dated_users(t.app_users), t.app_events, 3)
    users = found.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    total = sum(n for _, n in users)
    assert len(users) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(n for _, n in users) < total / 4
