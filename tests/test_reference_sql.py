"""Every report with a reference statement equals DuckDB's answer on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from pulsekit.operators import reference_sql as ref
from pulsekit.operators.journeys import LAST_EVENT_BEFORE_PAYMENT_SQL
from pulsekit.operators.monitoring import ALWAYS_VALID_MONITORING_SQL
from pulsekit.operators.segments import UPLIFT_SEGMENT_SEARCH_SQL
from pulsekit.plans import jobs
from pulsekit.plans.history import DAILY_REPORTS_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_root

# Report job and the reference statement that states its result.
CASES = {
    "funnel_by_group": (jobs.funnel_by_group, ref.FUNNEL_BY_GROUP),
    "sql_over_views": (jobs.sql_over_views, ref.FUNNEL_BY_GROUP),
    "funnel_by_segment": (jobs.funnel_by_segment, ref.FUNNEL_BY_SEGMENT),
    "funnel_by_cohort_week": (jobs.funnel_by_cohort_week, ref.FUNNEL_BY_COHORT_WEEK),
    "funnel_stages_long": (jobs.funnel_stages_long, ref.FUNNEL_STAGES_LONG),
    "user_revenue": (jobs.user_revenue, ref.USER_REVENUE),
    "group_metrics": (jobs.group_metrics, ref.GROUP_METRICS),
    "segment_metrics": (jobs.segment_metrics, ref.SEGMENT_METRICS),
    "segment_metrics_sql": (jobs.segment_metrics_sql, ref.SEGMENT_METRICS_ROUNDED),
    "top_segments": (jobs.top_segments, ref.TOP_SEGMENTS),
    "segment_metrics_by_arm": (jobs.segment_metrics_by_arm, ref.SEGMENT_METRICS_BY_ARM),
    "arpu_by_cohort_and_arm": (jobs.arpu_by_cohort_and_arm, ref.ARPU_BY_COHORT_AND_ARM),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, ref.REPEAT_PURCHASE_RATE),
    "payment_count_distribution": (jobs.payment_count_distribution, ref.PAYMENT_COUNT_DISTRIBUTION),
    "revenue_by_product_type": (jobs.revenue_by_product_type, ref.REVENUE_BY_PRODUCT_TYPE),
    "daily_revenue": (jobs.daily_revenue, ref.DAILY_REVENUE),
    "refund_summary": (jobs.refund_summary, ref.REFUND_SUMMARY),
    "conversion_contingency": (jobs.conversion_contingency, ref.CONVERSION_CONTINGENCY),
    "chi_square_test": (jobs.chi_square_test, ref.CHI_SQUARE_TEST),
    "mann_whitney_test": (jobs.mann_whitney_test, ref.MANN_WHITNEY_TEST),
    "pooled_midranks": (jobs.pooled_midranks, ref.POOLED_MIDRANKS),
    "relative_uplift": (jobs.relative_uplift, ref.RELATIVE_UPLIFT),
    "ab_test_report": (jobs.ab_test_report, ref.AB_TEST_REPORT),
    "sample_ratio_check": (jobs.sample_ratio_check, ref.SAMPLE_RATIO_CHECK),
    "arm_balance_by_segment": (jobs.arm_balance_by_segment, ref.ARM_BALANCE_BY_SEGMENT),
    "funnel_stage_tests": (jobs.funnel_stage_tests, ref.FUNNEL_STAGE_TESTS),
    "guardrail_metrics": (jobs.guardrail_metrics, ref.GUARDRAIL_METRICS),
    "conversion_by_signup_weekday": (jobs.conversion_by_signup_weekday, ref.CONVERSION_BY_SIGNUP_WEEKDAY),
    "sequential_ab_monitoring": (jobs.sequential_ab_monitoring, ref.SEQUENTIAL_AB_MONITORING),
    "cohort_sizes": (jobs.cohort_sizes, ref.COHORT_SIZES),
    "cohort_activity": (jobs.cohort_activity, ref.COHORT_ACTIVITY),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION),
    "retention_matrix": (jobs.retention_matrix, ref.RETENTION_MATRIX),
    "cohort_retention_by_arm": (jobs.cohort_retention_by_arm, ref.COHORT_RETENTION_BY_ARM),
    "cohort_retention_by_channel": (jobs.cohort_retention_by_channel, ref.COHORT_RETENTION_BY_CHANNEL),
    "cohort_revenue_curve": (jobs.cohort_revenue_curve, ref.COHORT_REVENUE_CURVE),
    "weekly_active_users": (jobs.weekly_active_users, ref.WEEKLY_ACTIVE_USERS),
    "daily_active_users": (jobs.daily_active_users, ref.DAILY_ACTIVE_USERS),
    "rolling_7day_active_users": (jobs.rolling_7day_active_users, ref.ROLLING_7DAY_ACTIVE_USERS),
    "time_to_first_purchase": (jobs.time_to_first_purchase, ref.TIME_TO_FIRST_PURCHASE),
    "user_activity_profile": (jobs.user_activity_profile, ref.USER_ACTIVITY_PROFILE),
    "event_transition_counts": (jobs.event_transition_counts, ref.EVENT_TRANSITION_COUNTS),
    "top_active_users": (jobs.top_active_users, ref.TOP_ACTIVE_USERS),
    "table_profile": (jobs.table_profile, ref.TABLE_PROFILE),
    "duplicate_events_report": (jobs.duplicate_events_report, ref.DUPLICATE_EVENTS_REPORT),
    "duplicate_payments_report": (jobs.duplicate_payments_report, ref.DUPLICATE_PAYMENTS_REPORT),
    "orphan_facts": (jobs.orphan_facts, ref.ORPHAN_FACTS),
    "late_event_report": (jobs.late_event_report, ref.LATE_EVENT_REPORT),
    "clock_anomalies": (jobs.clock_anomalies, ref.CLOCK_ANOMALIES),
    "funnel_payment_consistency": (jobs.funnel_payment_consistency, ref.FUNNEL_PAYMENT_CONSISTENCY),
    "validate_inputs": (jobs.validate_inputs, ref.VALIDATE_INPUTS),
    "ordered_funnel": (jobs.ordered_funnel, ref.ORDERED_FUNNEL),
    "executive_summary": (jobs.executive_summary, ref.EXECUTIVE_SUMMARY),
    "ab_test_by_channel": (jobs.ab_test_by_channel, ref.AB_TEST_BY_CHANNEL),
    "label_variants_audit": (jobs.label_variants_audit, ref.LABEL_VARIANTS_AUDIT),
    "user_sessions": (jobs.user_sessions, ref.USER_SESSIONS),
    "monthly_revenue_movements": (jobs.monthly_revenue_movements, ref.MONTHLY_REVENUE_MOVEMENTS),
    "uplift_by_weeks_since_signup": (jobs.uplift_by_weeks_since_signup, ref.UPLIFT_BY_WEEKS_SINCE_SIGNUP),
    "cuped_arpu_test": (jobs.cuped_arpu_test, ref.CUPED_ARPU_TEST),
    "clean_user_facts": (jobs.clean_user_facts, ref.CLEAN_USER_FACTS),
    "revenue_rows": (jobs.revenue_rows, ref.REVENUE_ROWS),
    "buyer_flags": (jobs.buyer_flags, ref.BUYER_FLAGS),
    "control_users": (jobs.control_users, ref.CONTROL_USERS),
    "activity_events": (jobs.activity_events, ref.ACTIVITY_EVENTS),
    "users_with_events": (jobs.users_with_events, ref.USERS_WITH_EVENTS),
    "user_event_counts": (jobs.user_event_counts, ref.USER_EVENT_COUNTS),
    "events_with_signup_date": (jobs.events_with_signup_date, ref.EVENTS_WITH_SIGNUP_DATE),
    "users_with_cohort_size": (jobs.users_with_cohort_size, ref.USERS_WITH_COHORT_SIZE),
    "revenue_per_user": (jobs.revenue_per_user, ref.REVENUE_PER_USER),
    "arm_means": (jobs.arm_means, ref.ARM_MEANS),
    "payment_rows_per_user": (jobs.payment_rows_per_user, ref.PAYMENT_ROWS_PER_USER),
    "users_per_event_name": (jobs.users_per_event_name, ref.USERS_PER_EVENT_NAME),
    "stage_distinct_counts": (jobs.stage_distinct_counts, ref.STAGE_DISTINCT_COUNTS),
    "buyers_by_arm": (jobs.buyers_by_arm, ref.BUYERS_BY_ARM),
    "first_users": (jobs.first_users, ref.FIRST_USERS),
    "best_segment": (jobs.best_segment, ref.BEST_SEGMENT),
    "event_stages": (jobs.event_stages, ref.EVENT_STAGES),
    "export_sorted_events": (jobs.export_sorted_events, ref.ALL_EVENTS),
    "csv_round_trip": (jobs.csv_round_trip, ref.CSV_ROUND_TRIP),
    "funnel_csv_export": (jobs.funnel_csv_export, ref.FUNNEL_BY_GROUP),
    "ingest_raw_tables": (jobs.ingest_raw_tables, ref.INGEST_RAW_TABLES),
    "report_bundle": (jobs.report_bundle, ref.REPORT_BUNDLE),
    "always_valid_ab_monitoring": (jobs.always_valid_ab_monitoring, ALWAYS_VALID_MONITORING_SQL),
    "uplift_segment_search": (jobs.uplift_segment_search, UPLIFT_SEGMENT_SEARCH_SQL),
    "daily_report_history": (jobs.daily_report_history, DAILY_REPORTS_SQL),
    "last_event_before_payment": (jobs.last_event_before_payment, LAST_EVENT_BEFORE_PAYMENT_SQL),
    "stream_user_sessions": (jobs.stream_user_sessions, ref.USER_SESSIONS),
    "stream_event_ingest": (jobs.stream_event_ingest, ref.EARLIEST_GOOD_ARRIVAL_PER_EVENT),
    "stream_funnel_by_group": (jobs.stream_funnel_by_group, ref.FUNNEL_BY_GROUP),
    "stream_daily_active_users": (jobs.stream_daily_active_users, ref.DAILY_ACTIVE_USERS_ONLY),
    "stream_hourly_event_counts": (jobs.stream_hourly_event_counts, ref.HOURLY_EVENT_COUNTS),
    "stream_late_event_split": (jobs.stream_late_event_split, ref.LATE_EVENT_SPLIT),
    "stream_revenue_by_arm": (jobs.stream_revenue_by_arm, ref.REVENUE_BY_ARM),
    "stream_cohort_retention": (jobs.stream_cohort_retention, ref.COHORT_RETENTION),
}

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_reference(spark, name, dataset):
    job, sql = CASES[name]
    tables_dir = os.path.join(tables_root(), dataset)
    df = job(spark, tables_dir)
    ref_columns, ref_rows = duckdb_rows(tables_dir, sql)
    assert_same_rows(df.collect(), df.columns, ref_columns, ref_rows)
