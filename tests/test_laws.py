"""Laws that tie reports together, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import experiment, funnel, revenue
from pulsekit.operators.users import distinct_users
from pulsekit.sources.tables import read_tables
from tests.conftest import tables_root
from tests.fixtures import published_population


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return read_tables(spark, os.path.join(tables_root(), request.param))


def test_segment_users_plus_dropped_users_give_all_users(spark, tables):
    users = distinct_users(tables.app_users)
    dropped = users.where(F.col("channel").isNull() | F.col("platform").isNull()).count()
    in_segments = revenue.segment_metrics(tables.app_users, tables.payments).agg(F.sum("users")).first()[0]
    assert in_segments + dropped == users.count()


def test_both_segment_forms_agree_on_non_null_pairs(spark, tables):
    a = {(r.channel, r.platform): (r.users, r.buyers, r.revenue) for r in revenue.segment_metrics(tables.app_users, tables.payments).collect()}
    b = {
        (r.channel, r.platform): (r.users, r.buyers, r.revenue)
        for r in revenue.segment_metrics_rounded(tables.app_users, tables.payments).collect()
        if r.channel is not None and r.platform is not None
    }
    assert a == b


def test_segment_funnels_sum_to_arm_funnel(spark, tables):
    by_arm = {r.ab_group: r for r in funnel.funnel_by_group(tables.app_users, tables.app_events).collect()}
    sums = (
        funnel.funnel_by_segment(tables.app_users, tables.app_events)
        .groupBy("ab_group")
        .agg(*[F.sum(c).alias(c) for c in ("users", "visited", "buyers")])
        .collect()
    )
    for r in sums:
        assert (r.users, r.visited, r.buyers) == (by_arm[r.ab_group].users, by_arm[r.ab_group].visited, by_arm[r.ab_group].buyers)


def test_segment_arms_sum_to_segment_totals(spark, tables):
    by_arm = revenue.segment_metrics_by_arm(tables.app_users, tables.payments)
    totals = by_arm.groupBy("channel", "platform").agg(F.sum("users").alias("users"), F.sum("buyers").alias("buyers"))
    users = distinct_users(tables.app_users).where(
        F.col("channel").isNotNull() & F.col("platform").isNotNull() & F.col("ab_group").isNotNull()
    )
    expected = users.groupBy("channel", "platform").agg(F.count("*").alias("users"))
    got = {(r.channel, r.platform): r.users for r in totals.collect()}
    assert got == {(r.channel, r.platform): r.users for r in expected.collect()}


def test_published_contingency(spark):
    users, _, payments = published_population(spark)
    rows = {r.ab_group: (r.buyers, r.non_buyers) for r in experiment.conversion_contingency(users, payments).collect()}
    assert rows == {"control": (304, 2708), "test": (351, 2637)}
