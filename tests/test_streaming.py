"""Streaming jobs run in several micro-batches and across a restart equal the batch reports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsekit.operators import activity
from pulsekit.plans import jobs
from pulsekit.sources.storage import WORK_DIR, shared_dir
from pulsekit.sources.tables import read_tables
from pulsekit.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, os.path.join(tables_root(), "odd"))


def _land(df, folder: str, order: str, parts: int) -> None:
    """Writes ``df`` in ``order`` as ``parts`` successive files into ``folder``, next to files already there."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order).asc_nulls_last())))
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_arrivals(spark, scratch, df, order, run):
    """Lands the first half, runs the job, lands the rest and runs it again from its checkpoint."""
    source, out = f"{scratch}/source", f"{scratch}/out"
    cut = df.agg(F.percentile_approx(order, 0.5)).first()[0]
    _land(df.where(F.col(order) <= cut), source, order, 3)
    run(source, out)
    _land(df.where((F.col(order) > cut) | F.col(order).isNull()), source, order, 3)
    return run(source, out)


def _same(result, expected):
    assert_same_rows(result.collect(), result.columns, expected.columns, expected.collect())


def test_event_ingest_keeps_first_arrival_of_each_good_event(spark, scratch, tables):
    events = tables.app_events

    def run(source, out):
        return streaming.stream_event_ingest(spark, streaming.event_stream(spark, source, max_files_per_trigger=1), out)

    result = _run_in_two_arrivals(spark, scratch, events, "ingested_at", run)
    good = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    expected = good.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), "ingested_at").alias("r")).select("r.*")
    _same(result, expected)
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").count()
    assert quarantined == events.count() - good.count()


def test_daily_and_hourly_streams(spark, scratch, tables):
    events = tables.app_events

    def run_daily(source, out):
        return streaming.stream_daily_active_users(spark, streaming.event_stream(spark, source, max_files_per_trigger=1), out)

    expected = activity.daily_active_users(events).drop("events")
    _same(_run_in_two_arrivals(spark, f"{scratch}/d", events, "ingested_at", run_daily), expected)

    def run_hourly(source, out):
        return streaming.stream_hourly_event_counts(spark, streaming.event_stream(spark, source, max_files_per_trigger=1), out)

    from pulsekit.functions.columns import hour_start

    expected = (
        events.where(F.col("event_time").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy(hour_start("event_time").alias("hour_start"), "event_name")
        .agg(F.count("*").alias("events"))
    )
    _same(_run_in_two_arrivals(spark, f"{scratch}/h", events, "ingested_at", run_hourly), expected)


def test_late_split_routes_every_row_once(spark, scratch, tables):
    events = tables.app_events

    def run(source, out):
        return streaming.stream_late_event_split(spark, streaming.event_stream(spark, source, max_files_per_trigger=1), out)

    result = _run_in_two_arrivals(spark, scratch, events, "ingested_at", run)
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at"))
    late = F.col("event_time").isNull() | (lag > 48 * 3_600_000_000)
    expected = events.select(
        "event_id", "event_time", "ingested_at", F.when(late, "late").otherwise("on_time").alias("destination")
    )
    _same(result, expected)


def test_revenue_stream_equals_batch_sums(spark, scratch, tables):
    users, payments = tables.app_users, tables.payments

    def run(source, out):
        return streaming.stream_revenue_by_arm(
            spark, streaming.payment_stream(spark, source, max_files_per_trigger=1), users, out
        )

    result = _run_in_two_arrivals(spark, scratch, payments, "transaction_id", run)
    known = users.dropDuplicates(["user_id"]).where(F.col("ab_group").isNotNull()).select("user_id", "ab_group")
    expected = (
        payments.where(F.col("amount").isNotNull())
        .join(known, "user_id")
        .groupBy("ab_group")
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_distinct("user_id").alias("payers"),
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        )
    )
    _same(result, expected)


def test_watermarked_counts_drop_hours_that_closed_before_the_row_came(spark, scratch):
    # Made-up log: a row a day, then on the fourth day one punctual row, its repeat, one three days late and one with a wrong clock.
    rows = [
        (1, "2026-01-01 10:00:00", "2026-01-01 10:01:00"),
        (2, "2026-01-02 10:00:00", "2026-01-02 10:01:00"),
        (3, "2036-02-07 00:00:00", "2026-01-02 11:00:00"),
        (4, "2026-01-03 10:00:00", "2026-01-03 10:01:00"),
        (5, "2026-01-04 10:00:00", "2026-01-04 10:01:00"),
        (5, "2026-01-04 10:00:00", "2026-01-04 10:02:00"),
        (6, "2026-01-01 10:30:00", "2026-01-04 10:03:00"),
        (7, None, "2026-01-04 10:04:00"),
    ]
    events = spark.createDataFrame(rows, "event_id long, event_time string, ingested_at string").selectExpr(
        "event_id", "1L as user_id", "cast(event_time as timestamp_ntz) as event_time", "'visit' as event_name", "cast(ingested_at as timestamp_ntz) as ingested_at"
    )
    streaming.land_in_arrival_order(spark, events, f"{scratch}/arrivals")
    stream = streaming.event_stream(spark, f"{scratch}/arrivals", max_files_per_trigger=1)
    counts = streaming.stream_hourly_event_counts_watermarked(spark, stream, f"{scratch}/out").collect()
    assert sorted((str(r.hour_start), r.events) for r in counts) == [(f"2026-01-0{day} 10:00:00", 1) for day in range(1, 5)]


def test_watermarked_counts_keep_few_parts_of_state_for_small_days(spark, scratch):
    folder = f"{scratch}/tables"
    for name, table in read_tables(spark, os.path.join(tables_root(), "sf0.001")).as_dict().items():
        early = "ingested_at < timestamp_ntz'2026-01-05'" if name == "app_events" else "true"
        table.where(early).write.parquet(f"{folder}/{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = glob.glob(f"{shared_dir(spark)}/pulsekit/stream_hourly_event_counts_watermarked/*")
    assert jobs.stream_hourly_event_counts_watermarked(spark, folder).count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    (run,) = set(glob.glob(f"{shared_dir(spark)}/pulsekit/stream_hourly_event_counts_watermarked/*")) - set(runs)
    assert [os.path.basename(p) for p in glob.glob(f"{run}/_checkpoint/state/0/[0-9]*")] == ["0"]


def test_retention_stream_never_broadcasts_the_users(spark, scratch, tables, monkeypatch):
    plans, write = [], streaming.write_batch
    monkeypatch.setattr(streaming, "write_batch", lambda df, *to: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *to)))
    tables.app_events.write.parquet(f"{scratch}/source")
    streaming.stream_cohort_retention(spark, streaming.event_stream(spark, f"{scratch}/source"), tables.app_users, f"{scratch}/out")
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_streams_over_an_empty_log_return_empty_reports(spark, scratch, tables):
    source = f"{scratch}/source"
    tables.app_events.limit(0).write.parquet(source)
    daily = streaming.stream_daily_active_users(spark, streaming.event_stream(spark, source), f"{scratch}/d")
    assert daily.collect() == [] and daily.columns == ["activity_date", "active_users"]
    ingest = streaming.stream_event_ingest(spark, streaming.event_stream(spark, source), f"{scratch}/i")
    assert ingest.count() == 0
    funnel_rows = streaming.stream_funnel_by_group(
        spark, streaming.event_stream(spark, source), tables.app_users, f"{scratch}/f"
    ).collect()
    assert all(r.visited == 0 for r in funnel_rows) and funnel_rows


def test_stream_source_of_file_and_folder_tables(spark, scratch, tables):
    single = os.path.join(tables_root(), "odd", "app_events.parquet")
    assert streaming.table_stream_source(spark, single) == (os.path.join(tables_root(), "odd"), "app_events.parquet")
    folder = f"{scratch}/app_events.parquet"
    tables.app_events.repartition(3).write.parquet(folder)
    assert streaming.table_stream_source(spark, folder) == (folder, None)


def test_a_job_goes_on_in_its_work_folder_and_limits_its_batches(spark, scratch, tables, monkeypatch):
    folder, late = f"{scratch}/tables/app_events.parquet", F.col("ingested_at") > F.lit("2026-03-01").cast("timestamp_ntz")
    monkeypatch.setattr(streaming.read_stream, "__defaults__", (None, None, 1))
    spark.conf.set(WORK_DIR, f"{scratch}/work")
    try:
        _land(tables.app_events.where(~late), folder, "ingested_at", 2)
        jobs.stream_late_event_split(spark, f"{scratch}/tables")
        _land(tables.app_events.where(late), folder, "ingested_at", 1)
        routed = jobs.stream_late_event_split(spark, f"{scratch}/tables")
    finally:
        spark.conf.unset(WORK_DIR)
    assert routed.count() == tables.app_events.where(late.isNotNull()).count()
    batches = spark.read.parquet(f"{scratch}/work/stream_late_event_split/on_time").select("batch_id").distinct()
    assert sorted(r.batch_id for r in batches.collect()) == [0, 1, 2]


def test_streams_run_on_the_rocksdb_state_store(spark, scratch, tables):
    from pulsekit.settings import cluster_settings

    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key, None)
    spark.conf.set(key, cluster_settings(1, 1, 1)[key])
    try:
        source = os.path.join(tables_root(), "sf0.001")
        result = streaming.stream_daily_active_users(
            spark, streaming.event_stream(spark, source, "app_events.parquet"), f"{scratch}/r"
        )
        _same(result, activity.daily_active_users(read_tables(spark, source).app_events).drop("events"))
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
