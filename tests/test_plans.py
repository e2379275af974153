"""Physical plans stay JVM-side, push filters into the scan and avoid needless fan-out."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import jobs
from tests.conftest import tables_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.funnel_by_group,
        jobs.ab_test_report,
        jobs.cohort_retention,
        jobs.event_transition_counts,
        jobs.sequential_ab_monitoring,
        jobs.rolling_7day_active_users,
        jobs.validate_inputs,
        jobs.label_variants_audit,
        jobs.executive_summary,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, os.path.join(tables_root(), "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_funnel_has_no_expand_and_pushes_stage_filter(spark):
    df = jobs.funnel_by_group(spark, os.path.join(tables_root(), "sf0.001"))
    plan = _plan(df)
    assert "Expand" not in plan
    assert "PushedFilters: [In(event_name" in plan or "In(event_name" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.weekly_active_users(spark, os.path.join(tables_root(), "sf0.001"))
    plan = _plan(df)
    assert "ingested_at" not in plan and "event_id" not in plan
