"""Runnable jobs: each reads the three tables from a folder and returns one report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``app_users.parquet``, ``app_events.parquet`` and ``payments.parquet``.
Jobs that write data put it in a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsekit.models import churn, lifetime_value, propensity, uplift
from pulsekit.operators import activity, approx, clean, experiment, funnel, journeys, monitoring, quality, refunds, retention, revenue, segments, simulation, steps, summaries, users
from pulsekit.plans import bundle, history, sql_views, summary
from pulsekit.schemas import STUDY_END
from pulsekit.sources import csv_io, export, ingest, merge
from pulsekit.sources.storage import job_dir, run_dir
from pulsekit.sources.tables import read_tables, table_path
from pulsekit.streaming import jobs as streaming


def _tables(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir)


# Funnel reports.
def funnel_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return funnel.funnel_by_group(t.app_users, t.app_events)


def funnel_stages_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_stages_long(funnel_by_group(spark, tables_dir))


def funnel_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return funnel.funnel_by_segment(t.app_users, t.app_events)


def funnel_by_cohort_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return funnel.funnel_by_cohort_week(t.app_users, t.app_events)


def ordered_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return funnel.ordered_funnel(t.app_users, t.app_events)


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_views.sql_over_views(spark, _tables(spark, tables_dir))


# Monetization reports.
def user_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return users.user_revenue(t.app_users, t.payments)


def group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.group_metrics(t.app_users, t.payments)


def segment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.segment_metrics(t.app_users, t.payments)


def segment_metrics_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.segment_metrics_rounded(t.app_users, t.payments)


def top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_segments(segment_metrics(spark, tables_dir))


def segment_metrics_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.segment_metrics_by_arm(t.app_users, t.payments)


def arpu_by_cohort_and_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.arpu_by_cohort_and_arm(t.app_users, t.payments)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.repeat_purchase_rate(t.app_users, t.payments)


def payment_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.payment_count_distribution(t.app_users, t.payments)


def revenue_by_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.revenue_by_product_type(t.app_users, t.payments)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_revenue(_tables(spark, tables_dir).payments)


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.refund_summary(_tables(spark, tables_dir).payments)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return summary.executive_summary(t.app_users, t.payments)


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.refund_matching(_tables(spark, tables_dir).payments)


# Experiment reports.
def conversion_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.conversion_contingency(t.app_users, t.payments)


def chi_square_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.chi_square_test(t.app_users, t.payments)


def mann_whitney_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.mann_whitney_test(t.app_users, t.payments)


def pooled_midranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.pooled_midranks(t.app_users, t.payments)


def relative_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.relative_uplift(t.app_users, t.payments)


def ab_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.ab_test_report(t.app_users, t.payments)


def ab_test_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.ab_test_by_channel(t.app_users, t.payments)


def sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment.sample_ratio_check(_tables(spark, tables_dir).app_users)


def arm_balance_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment.arm_balance_by_segment(_tables(spark, tables_dir).app_users)


def funnel_stage_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.funnel_stage_tests(t.app_users, t.app_events)


def guardrail_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.guardrail_metrics(t.app_users, t.app_events)


def conversion_by_signup_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.conversion_by_signup_weekday(t.app_users, t.payments)


def sequential_ab_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.sequential_ab_monitoring(t.app_users, t.payments)


def bootstrap_arpu_uplift_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return approx.bootstrap_arpu_uplift_interval(t.app_users, t.payments)


# Retention and activity.
def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_sizes(_tables(spark, tables_dir).app_users)


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.cohort_activity(t.app_users, t.app_events)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.cohort_retention(t.app_users, t.app_events)


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_matrix(cohort_retention(spark, tables_dir))


def cohort_retention_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.cohort_retention_by_arm(t.app_users, t.app_events)


def cohort_retention_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.cohort_retention_by_channel(t.app_users, t.app_events)


def cohort_revenue_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return retention.cohort_revenue_curve(t.app_users, t.payments)


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_active_users(_tables(spark, tables_dir).app_events)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_tables(spark, tables_dir).app_events)


def rolling_7day_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users(_tables(spark, tables_dir).app_events, days=7)


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.time_to_first_purchase(t.app_users, t.app_events)


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.user_activity_profile(t.app_users, t.app_events, t.payments)


def event_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.event_transition_counts(_tables(spark, tables_dir).app_events)


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.top_active_users(t.app_users, t.app_events)


# Approximate reports.
def approx_weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_weekly_active_users(_tables(spark, tables_dir).app_events)


def approx_funnel_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return approx.approx_funnel_by_group(t.app_users, t.app_events)


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return approx.approx_revenue_quantiles(t.app_users, t.payments)


# Data quality.
def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.validate_inputs(t.app_users, t.app_events, t.payments)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.table_profile(t.app_users, t.app_events, t.payments)


def label_variants_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.label_variants_audit(t.app_users, t.app_events, t.payments)


def duplicate_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_events_report(_tables(spark, tables_dir).app_events)


def duplicate_payments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_payments_report(_tables(spark, tables_dir).payments)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_facts(t.app_users, t.app_events, t.payments)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(_tables(spark, tables_dir).app_events)


def clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clock_anomalies(_tables(spark, tables_dir).app_events)


def funnel_payment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.funnel_payment_consistency(t.app_users, t.app_events, t.payments)


# Sessions, monthly movements and further views of the experiment.
def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_sessions(_tables(spark, tables_dir).app_events)


def monthly_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_movements(_tables(spark, tables_dir).payments)


def uplift_by_weeks_since_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.uplift_by_weeks_since_signup(t.app_users, t.payments)


def cuped_arpu_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return experiment.cuped_arpu_test(t.app_users, t.app_events, t.payments)


def always_valid_ab_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return monitoring.always_valid_monitoring(t.app_users, t.payments)


def aa_test_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return simulation.aa_test_simulation(t.app_users, t.payments)


def uplift_segment_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return segments.uplift_segment_search(t.app_users, t.payments)


def daily_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.add_reports(_tables(spark, tables_dir), job_dir(spark, "daily_report_history"), dt.date.fromisoformat(STUDY_END))


# Users' ways through the product.
def last_event_before_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return journeys.last_event_before_payment(t.app_events, t.payments)


def purchase_path_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.purchase_path_attribution(_tables(spark, tables_dir).app_events)


def frequent_event_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.frequent_event_paths(_tables(spark, tables_dir).app_events)


def retention_from_stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    folder = job_dir(spark, "retention_summaries")
    summaries.store_cohorts(t.app_users, folder)
    summaries.add_months(t.app_events, folder)
    return summaries.retention_from_summaries(spark, folder)


# Models of single users.
def purchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return propensity.purchase_propensity(t.app_users, t.app_events, t.payments)


def churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return churn.churn_risk(t.app_users, t.app_events)


def treatment_effect_by_user_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return uplift.treatment_effect_by_user(t.app_users, t.app_events, t.payments)


def ltv_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lifetime_value.lifetime_value(t.app_users, t.app_events, t.payments)


# Jobs that write data.
def clean_user_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return clean.clean_user_facts(spark, t.app_users, t.app_events, t.payments, run_dir(spark, "clean_user_facts"))


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle.report_bundle(spark, _tables(spark, tables_dir), run_dir(spark, "report_bundle"))


def ingest_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, _tables(spark, tables_dir), run_dir(spark, "ingest_raw_tables"))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_io.csv_round_trip(spark, _tables(spark, tables_dir), run_dir(spark, "csv_round_trip"))


def export_sorted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _tables(spark, tables_dir).app_events
    return export.export_sorted_events(spark, events, run_dir(spark, "export_sorted_events"))


def events_merge_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _tables(spark, tables_dir).app_events
    return merge.events_merge_by_event_id(spark, events, job_dir(spark, "events_merge_by_event_id"))


def payments_merge_by_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = _tables(spark, tables_dir).payments
    return merge.payments_merge_by_transaction(spark, payments, job_dir(spark, "payments_merge_by_transaction"))


# Streaming jobs: the event log (or the payments table) is read as a file stream.
def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, file_glob = streaming.table_stream_source(spark, table_path(tables_dir, "app_events"))
    return streaming.event_stream(spark, folder, file_glob)


def stream_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_event_ingest(spark, _events(spark, tables_dir), job_dir(spark, "stream_event_ingest"))


def stream_funnel_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    users_table = _tables(spark, tables_dir).app_users
    return streaming.stream_funnel_by_group(
        spark, _events(spark, tables_dir), users_table, job_dir(spark, "stream_funnel_by_group")
    )


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_daily_active_users(
        spark, _events(spark, tables_dir), job_dir(spark, "stream_daily_active_users")
    )


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_hourly_event_counts(
        spark, _events(spark, tables_dir), job_dir(spark, "stream_hourly_event_counts")
    )


def stream_hourly_event_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_dir(spark, "stream_hourly_event_counts_watermarked")
    streaming.land_in_arrival_order(spark, _tables(spark, tables_dir).app_events, f"{out_dir}/arrivals")
    arrivals = streaming.event_stream(spark, f"{out_dir}/arrivals", max_files_per_trigger=1)
    partitions = streaming.state_parts(spark.read.parquet(f"{out_dir}/arrivals"))
    return streaming.stream_hourly_event_counts_watermarked(spark, arrivals, out_dir, partitions=partitions)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_user_sessions(spark, _events(spark, tables_dir), job_dir(spark, "stream_user_sessions"))


def stream_late_event_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_late_event_split(
        spark, _events(spark, tables_dir), job_dir(spark, "stream_late_event_split")
    )


def stream_revenue_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    users_table = _tables(spark, tables_dir).app_users
    folder, file_glob = streaming.table_stream_source(spark, table_path(tables_dir, "payments"))
    payments = streaming.payment_stream(spark, folder, file_glob)
    return streaming.stream_revenue_by_arm(spark, payments, users_table, job_dir(spark, "stream_revenue_by_arm"))


def stream_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    users_table = _tables(spark, tables_dir).app_users
    return streaming.stream_cohort_retention(
        spark, _events(spark, tables_dir), users_table, job_dir(spark, "stream_cohort_retention")
    )


# Building blocks of the reports, as queries of their own.
def revenue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.revenue_rows(_tables(spark, tables_dir).payments)


def buyer_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.buyer_flags(t.app_users, t.payments)


def control_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.arm_users(_tables(spark, tables_dir).app_users)


def activity_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.activity_events(_tables(spark, tables_dir).app_events)


def users_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.users_with_events(t.app_users, t.app_events)


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.user_event_counts(t.app_users, t.app_events)


def events_with_signup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.events_with_signup_date(t.app_users, t.app_events)


def users_with_cohort_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.users_with_cohort_size(_tables(spark, tables_dir).app_users)


def revenue_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.revenue_per_user(_tables(spark, tables_dir).payments)


def arm_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.arm_means(t.app_users, t.payments)


def payment_rows_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.payment_rows_per_user(_tables(spark, tables_dir).payments)


def users_per_event_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.users_per_event_name(_tables(spark, tables_dir).app_events)


def stage_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.stage_distinct_counts(t.app_users, t.app_events)


def buyers_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return steps.buyers_by_arm(t.app_users, t.payments)


def sorted_cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_sizes(_tables(spark, tables_dir).app_users).orderBy("cohort_week")


def first_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.first_users(_tables(spark, tables_dir).app_users)


def best_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.best_segment(segment_metrics(spark, tables_dir))


def event_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.event_stages(_tables(spark, tables_dir).app_events)


def funnel_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arm funnel written as headered CSV, replacing earlier output, and read back."""
    report = funnel_by_group(spark, tables_dir)
    return csv_io.write_and_read_csv(spark, report, run_dir(spark, "funnel_csv_export"))
