"""Writing and reading data: CSV round trips, sorted export, keyed merges, ingestion, the report bundle."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import bundle
from pulsekit.plans import jobs
from pulsekit.schemas import TABLE_SCHEMAS
from pulsekit.sources import csv_io, export, ingest, merge
from pulsekit.sources.tables import read_tables
from tests.compare import assert_same_rows
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def odd(spark):
    return read_tables(spark, os.path.join(tables_root(), "odd"))


def _same(result, expected):
    assert_same_rows(result.collect(), result.columns, expected.columns, expected.collect())


def test_csv_round_trip_keeps_every_value(spark, scratch, odd):
    rows = {r.table_name: r for r in csv_io.csv_round_trip(spark, odd, scratch).collect()}
    assert set(rows) == {"app_users", "app_events", "payments"}
    assert all(r.same_rows for r in rows.values())
    assert rows["app_events"].n_rows == odd.app_events.count()


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up values for the test: quotes, commas, edge spaces, no-break spaces, emoji, nulls.
    texts = [' lead', 'trail ', 'a,b', 'say "hi"', 'Control ', '', None, 'café \U0001F600', 'back\\slash']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    csv_io.write_csv(df, scratch)
    back = csv_io.read_csv(spark, scratch, df.schema)
    assert csv_io.same_rows(df, back).first().same_rows


def test_rows_are_compared_with_their_copies_in_one_shuffle(spark, capsys):
    def frame(*texts):
        return spark.createDataFrame([(t,) for t in texts], "text string")

    for other, same in ((("b", None, "a", "a"), True), (("a", "b", "b", None), False), (("a", "a", "b"), False), (("a", "a", "b", None, None), False)):
        assert csv_io.same_rows(frame("a", "a", "b", None), frame(*other)).first().same_rows == same
    capsys.readouterr()
    csv_io.same_rows(frame("a"), frame("b")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_export_files_are_globally_sorted(spark, scratch, odd):
    back = export.export_sorted_events(spark, odd.app_events, scratch, partitions=4)
    assert back.count() == odd.app_events.count()
    keys = []
    for path in sorted(glob.glob(f"{scratch}/part-*.parquet")):
        for r in spark.read.parquet(path).collect():
            keys.append(tuple((v is not None, v) for v in (r.user_id, r.event_time, r.event_id, r.ingested_at)))
    assert keys == sorted(keys)


def _earliest_per_event(events):
    return events.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), "ingested_at").alias("r")).select("r.*")


def test_event_merge_resumes_and_reapplies_without_change(spark, scratch, odd):
    events = odd.app_events
    merge.events_merge_by_event_id(spark, events, scratch, batches_per_commit=20, stop_after_commits=2)
    resumed = merge.events_merge_by_event_id(spark, events, scratch, batches_per_commit=7)
    _same(resumed, _earliest_per_event(events))
    again = merge.events_merge_by_event_id(spark, events, scratch)
    assert again.count() == resumed.count()
    uninterrupted = merge.events_merge_by_event_id(spark, events, f"{scratch}/whole", batches_per_commit=1000)
    _same(uninterrupted, resumed)


def test_payment_merge_keeps_one_row_per_transaction(spark, scratch, odd):
    payments = odd.payments
    merge.payments_merge_by_transaction(spark, payments, scratch, batches_per_commit=10, stop_after_commits=1)
    ledger = merge.payments_merge_by_transaction(spark, payments, scratch)
    _same(ledger, payments.dropDuplicates(["transaction_id"]))


def test_ingest_counts_add_up(spark, scratch, odd):
    rows = ingest.ingest_raw_tables(spark, odd, scratch).collect()
    for r in rows:
        assert r.rows_read == r.rows_clean + r.rows_quarantined + r.rows_dropped_as_repeats
    again = ingest.ingest_raw_tables(spark, odd, scratch).collect()
    assert sorted(rows) == sorted(again)
    clean_events = spark.read.parquet(f"{scratch}/clean/app_events")
    assert clean_events.count() == clean_events.select("event_id").distinct().count()
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/quarantine/app_users").select("reason").distinct().collect()}
    assert reasons <= {"null_signup_date", "null_ab_group"}


def test_report_bundle_counts_match_reports_and_rerun(spark, scratch, odd):
    tables_dir = os.path.join(tables_root(), "odd")
    first = {r.dataset: r.n_rows for r in bundle.report_bundle(spark, odd, scratch).collect()}
    assert first == {
        "funnel_by_group": jobs.funnel_by_group(spark, tables_dir).count(),
        "ab_group_metrics": jobs.group_metrics(spark, tables_dir).count(),
        "segment_metrics": jobs.segment_metrics(spark, tables_dir).count(),
        "ab_test_results": jobs.ab_test_report(spark, tables_dir).count(),
        "cohort_retention": jobs.cohort_retention(spark, tables_dir).count(),
    }
    second = {r.dataset: r.n_rows for r in bundle.report_bundle(spark, odd, scratch).collect()}
    assert first == second
    _same(spark.read.parquet(f"{scratch}/segment_metrics"), jobs.segment_metrics(spark, tables_dir))


def test_stopped_publish_keeps_the_old_dataset(spark, scratch, odd):
    bundle.publish(spark.range(3).toDF("n"), f"{scratch}/d")
    failing = spark.range(5).toDF("n").withColumn("n", F.expr("assert_true(n < 4)").cast("long") + F.col("n"))
    with pytest.raises(Exception):
        bundle.publish(failing, f"{scratch}/d")
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/d").collect()) == [0, 1, 2]


def test_writing_jobs_accept_empty_tables(spark, scratch, odd):
    from pulsekit.sources.tables import Tables

    empty = Tables(odd.app_users.limit(0), odd.app_events.limit(0), odd.payments.limit(0))
    assert merge.events_merge_by_event_id(spark, empty.app_events, f"{scratch}/m").count() == 0
    rows = ingest.ingest_raw_tables(spark, empty, f"{scratch}/i").collect()
    assert all(r.rows_read == 0 and r.rows_clean == 0 for r in rows)


def test_payments_without_a_date_are_merged_whenever_they_arrive(spark, scratch):
    schema = TABLE_SCHEMAS["payments"]
    day, money = dt.date(2026, 1, 5), Decimal("5.00")
    first = [(1, 1, day, money, "basic"), (2, 1, None, money, "basic")]
    later = [(3, 2, None, money, "plus"), (4, 2, dt.date(2026, 1, 6), money, "plus")]
    merge.payments_merge_by_transaction(spark, spark.createDataFrame(first, schema), scratch)
    for _ in range(2):
        ledger = merge.payments_merge_by_transaction(spark, spark.createDataFrame(first + later, schema), scratch)
        assert sorted(r.transaction_id for r in ledger.collect()) == [1, 2, 3, 4]


def test_rows_that_reach_a_merged_day_later_are_merged_too(spark, scratch):
    events, payments = TABLE_SCHEMAS["app_events"], TABLE_SCHEMAS["payments"]
    day, money = dt.date(2026, 3, 1), Decimal("5.00")
    at = [dt.datetime(2026, 3, 1, hour) for hour in (9, 10, 20, 21)]
    morning = [(1, 7, at[0], "visit", at[0]), (2, 7, at[1], "signup", at[1])]
    evening = [(2, 7, at[1], "signup", at[2]), (3, 7, at[2], "app_open", at[2]), (4, None, None, "visit", at[3])]
    # Sources may hold all rows so far or only the new ones.
    for name, then in (("all", morning + evening), ("new", evening)):
        folder = f"{scratch}/{name}"
        merge.events_merge_by_event_id(spark, spark.createDataFrame(morning, events), folder)
        merge.events_merge_by_event_id(spark, spark.createDataFrame(then, events), folder, stop_after_commits=0)
        for _ in range(2):
            merged = merge.events_merge_by_event_id(spark, spark.createDataFrame(then, events), folder)
            assert sorted((r.event_id, r.ingested_at) for r in merged.collect()) == [(1, at[0]), (2, at[1]), (3, at[2]), (4, at[3])]
    for ids in ([1], [1, 2], [2, 3], [1, 2, 3, 4]):
        rows = [(i, 1, None if i == 4 else day, money, "basic") for i in ids]
        ledger = merge.payments_merge_by_transaction(spark, spark.createDataFrame(rows, payments), f"{scratch}/ledger")
    assert sorted(r.transaction_id for r in ledger.collect()) == [1, 2, 3, 4]


def test_a_merge_compares_keys_once_for_all_its_batches(spark, scratch, monkeypatch):
    compared, new_rows = [], merge.new_rows
    monkeypatch.setattr(merge, "new_rows", lambda *given: compared.append(given) or new_rows(*given))
    # Each event arrives on two days in a row, the last one without a time of arrival.
    events = spark.sql("""
        select id as event_id, id as user_id, timestamp_ntz'2026-01-01 08:00' as event_time, 'visit' as event_name,
            if(id = 5, null, timestamp_ntz'2026-01-01 09:00' + make_dt_interval(cast(id + again as int))) as ingested_at
        from range(6) cross join (select explode(array(0, 1)) as again)
    """)
    merge.events_merge_by_event_id(spark, events, scratch, batches_per_commit=1, stop_after_commits=2)
    merged = merge.events_merge_by_event_id(spark, events, scratch, batches_per_commit=1).collect()
    assert len(compared) == 2
    assert sorted((r.event_id, r.ingested_at and r.ingested_at.day) for r in merged) == [*((i, i + 1) for i in range(5)), (5, None)]


def test_a_merge_reads_only_the_days_of_its_batches(spark, odd, capsys):
    payments = odd.payments
    merge.batch_rows(payments, "payment_date", ["2026-02-01", "2026-02-03"]).explain()
    assert "GreaterThanOrEqual(payment_date,2026-02-01)" in capsys.readouterr().out


def test_publishing_replaces_old_rows_even_with_none_and_finishes_a_stopped_swap(spark, scratch):
    folder = f"{scratch}/report"
    bundle.publish(spark.range(3).toDF("n"), folder)
    bundle.publish(spark.range(0).toDF("n"), folder)
    assert spark.read.parquet(folder).columns == ["n"] and spark.read.parquet(folder).count() == 0
    os.rename(folder, f"{folder}.replaced-by-hand")  # as a stop between the two renames leaves it
    spark.range(5).toDF("n").write.parquet(f"{folder}.ready")
    bundle.finish_swap(spark, folder)
    assert spark.read.parquet(folder).count() == 5
