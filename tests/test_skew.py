"""Reports stay exact when one user holds about a third of all events and skew handling splits work."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import reference_sql as ref
from pulsekit.plans import jobs
from pulsekit.sources.tables import read_tables
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_root

CASES = {
    "funnel_by_group": (jobs.funnel_by_group, ref.FUNNEL_BY_GROUP),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION),
    "cohort_activity": (jobs.cohort_activity, ref.COHORT_ACTIVITY),
    "event_transition_counts": (jobs.event_transition_counts, ref.EVENT_TRANSITION_COUNTS),
    "users_with_events": (jobs.users_with_events, ref.USERS_WITH_EVENTS),
    "ordered_funnel": (jobs.ordered_funnel, ref.ORDERED_FUNNEL),
    "orphan_facts": (jobs.orphan_facts, ref.ORPHAN_FACTS),
    "user_activity_profile": (jobs.user_activity_profile, ref.USER_ACTIVITY_PROFILE),
}


@pytest.fixture(scope="module")
def skewed_dir(spark):
    """The sf0.01 tables, with the heaviest user's events repeated under new ids until it holds a third."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = read_tables(spark, os.path.join(tables_root(), "sf0.01"))
    hot = t.app_events.groupBy("user_id").count().where(F.col("user_id").isNotNull()).orderBy(F.desc("count")).first()
    hot_rows = t.app_events.where(F.col("user_id") == hot.user_id)
    copies = 3
    max_id = t.app_events.agg(F.max("event_id")).first()[0]
    extra = hot_rows.select(
        F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("k"), *t.app_events.columns
    ).select(
        (F.col("event_id") + F.col("k") * F.lit(max_id + 1)).alias("event_id"),
        "user_id",
        (F.col("event_time") + F.expr("make_interval(0, 0, 0, 0, 0, k, 0)")).alias("event_time"),
        "event_name",
        "ingested_at",
    )
    t.app_events.unionByName(extra).write.parquet(f"{folder}/app_events.parquet")
    t.app_users.write.parquet(f"{folder}/app_users.parquet")
    t.payments.write.parquet(f"{folder}/payments.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_input_gives_exact_results(spark, skewed_dir, name):
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        job, sql = CASES[name]
        df = job(spark, skewed_dir)
        columns, rows = duckdb_rows(skewed_dir, sql)
        assert_same_rows(df.collect(), df.columns, columns, rows)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["cohort_activity", "events_with_signup_date", "users_with_events"])
def test_joins_of_event_rows_split_a_heavy_user(spark, skewed_dir, name):
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        result = getattr(jobs, name)(spark, skewed_dir)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["cohort_activity", "events_with_signup_date"])
def test_joins_of_event_rows_never_broadcast_the_users(spark, name):
    plan = getattr(jobs, name)(spark, os.path.join(tables_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
