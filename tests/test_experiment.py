"""The experiment tests on a population with published results, and their invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import experiment, funnel, revenue
from tests.fixtures import edge_tables, published_population

TOL = 1e-12


@pytest.fixture(scope="module")
def population(spark):
    return published_population(spark)


def test_published_group_metrics(spark, population):
    users, _, payments = population
    rows = {r.ab_group: r for r in revenue.group_metrics(users, payments).collect()}
    assert (rows["control"].buyers, rows["control"].revenue) == (304, 41472.0)
    assert (rows["test"].buyers, rows["test"].revenue) == (351, 49443.0)
    assert math.isclose(rows["control"].arpu, 13.768924302788845, rel_tol=TOL)
    assert math.isclose(rows["test"].arppu, 140.86324786324786, rel_tol=TOL)
    assert math.isclose(rows["test"].conversion_rate, 0.11746987951807229, rel_tol=TOL)


def test_published_funnel_rates(spark, population):
    users, events, _ = population
    rows = {r.ab_group: r for r in funnel.funnel_by_group(users, events).collect()}
    c, t = rows["control"], rows["test"]
    assert (c.onboarding_rate, c.payment_method_rate, c.purchase_conversion) == (0.7364, 0.34, 0.1009)
    assert (t.onboarding_rate, t.payment_method_rate, t.purchase_conversion) == (0.7072, 0.33, 0.1175)


def test_published_p_values(spark, population):
    users, _, payments = population
    chi = experiment.chi_square_test(users, payments).first()
    assert math.isclose(chi.statistic, 4.051343793786992, rel_tol=1e-12)
    assert abs(chi.p_value - 0.0441361980146963) < TOL
    mwu = experiment.mann_whitney_test(users, payments).first()
    assert mwu.statistic == 4424865.0
    assert math.isclose(mwu.z, 2.0680068377569043, rel_tol=1e-12)
    assert abs(mwu.p_value - 0.038639380123687096) < TOL
    report = {r.metric: r for r in experiment.ab_test_report(users, payments).collect()}
    assert math.isclose(report["purchase_conversion"].relative_uplift, 0.16387920101458486, rel_tol=1e-12)
    assert math.isclose(report["arpu"].relative_uplift, 0.20177788701100696, rel_tol=1e-12)
    assert report["arpu"].statistical_test == "mann_whitney_u"


def test_swapping_arms_keeps_p_values(spark, population):
    users, _, payments = population
    swapped = users.withColumn(
        "ab_group", F.when(F.col("ab_group") == "control", "test").otherwise("control")
    )
    a = experiment.mann_whitney_test(users, payments).first()
    b = experiment.mann_whitney_test(swapped, payments).first()
    assert abs(a.p_value - b.p_value) < TOL
    n1n2 = 3012 * 2988
    assert a.statistic + b.statistic == n1n2
    assert abs(
        experiment.chi_square_test(users, payments).first().p_value
        - experiment.chi_square_test(swapped, payments).first().p_value
    ) < TOL


def test_midranks_sum_law(spark, population):
    users, _, payments = population
    ranks = experiment.pooled_midranks(users, payments)
    total = ranks.agg(F.sum(F.col("rank") * (F.col("control_count") + F.col("test_count")))).first()[0]
    n = 6000
    assert total == n * (n + 1) / 2


def test_ranks_do_not_depend_on_partitioning(spark, population):
    users, _, payments = population
    a = experiment.mann_whitney_test(users, payments).first()
    b = experiment.mann_whitney_test(users.repartition(3), payments.repartition(5)).first()
    assert a == b


def test_edge_fixture_experiment(spark):
    users, _, payments = edge_tables(spark)
    chi = experiment.chi_square_test(users, payments).first()
    assert (chi.statistic, chi.p_value) == (0.0, 1.0)
    mwu = experiment.mann_whitney_test(users, payments).first()
    assert (mwu.statistic, mwu.z, mwu.p_value) == (4.0, 0.0, 1.0)


def test_undefined_statistics_are_null(spark):
    users, _, payments = edge_tables(spark)
    only_control = users.where(F.col("ab_group") == "control")
    chi = experiment.chi_square_test(only_control, payments).first()
    assert chi.statistic is None and chi.p_value is None
    mwu = experiment.mann_whitney_test(only_control, payments).first()
    assert mwu.z is None and mwu.p_value is None
    contingency = {r.ab_group: r for r in experiment.conversion_contingency(only_control, payments).collect()}
    assert (contingency["test"].buyers, contingency["test"].non_buyers) == (0, 0)
    uplift = {r.metric: r for r in experiment.relative_uplift(only_control, payments).collect()}
    assert uplift["arpu"].test_value is None and uplift["arpu"].relative_uplift is None
    equal = users.where(F.col("user_id").isin(3, 6))
    assert experiment.mann_whitney_test(equal, payments).first().p_value is None
