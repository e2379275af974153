"""Reports without a reference statement, checked against brute force or their own definitions."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsekit.operators import approx, experiment, funnel, quality, revenue
from pulsekit.operators.quality import AUDITED_LABELS
from pulsekit.plans import summary
from pulsekit.sources.tables import read_tables
from tests.conftest import tables_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return read_tables(spark, os.path.join(tables_root(), request.param))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_report_by_channel_equals_report_inside_each_channel(spark, tables):
    users, payments = tables.app_users, tables.payments
    by_channel = experiment.ab_test_by_channel(users, payments).collect()
    channels = {r.channel for r in by_channel}
    assert channels == {r.channel for r in users.where(F.col("channel").isNotNull()).select("channel").distinct().collect()}
    for channel in list(channels)[:4]:
        inside = users.where(F.col("channel") == channel)
        expected = {r.metric: r for r in experiment.ab_test_report(inside, payments).collect()}
        for r in (x for x in by_channel if x.channel == channel):
            e = expected[r.metric]
            for c in ("control", "test_value", "relative_uplift", "p_value"):
                assert _close(getattr(r, c), getattr(e, c)), (channel, r.metric, c)


def test_executive_summary_repeats_its_sources(spark, tables):
    users, payments = tables.app_users, tables.payments
    row = summary.executive_summary(users, payments).first()
    arms = {r.ab_group: r for r in revenue.group_metrics(users, payments).collect()}
    report = {r.metric: r for r in experiment.ab_test_report(users, payments).collect()}
    best = revenue.top_segments(revenue.segment_metrics(users, payments)).first()
    assert _close(row.control_conversion, arms["control"].conversion_rate)
    assert _close(row.test_arpu, arms["test"].arpu)
    assert _close(row.arpu_p_value, report["arpu"].p_value)
    assert _close(row.conversion_uplift, report["purchase_conversion"].relative_uplift)
    assert row.best_segment == best.segment and _close(row.best_segment_revenue, best.revenue)
    assert row.control_conversion_text == f"{100 * row.control_conversion:.2f}%" or abs(
        float(row.control_conversion_text[:-1]) - 100 * row.control_conversion
    ) <= 0.005 + 1e-9
    assert "," not in row.best_segment_revenue_text
    assert len(row.conversion_p_value_text.split(".")[1]) == 4


def test_number_text_rounds_half_up_on_the_decimal_value(spark):
    from pulsekit.functions.columns import fixed_text, percent_text

    df = spark.createDataFrame([(0.1175,), (0.125,), (-0.03204,), (None,), (1234567.005,)], "x double")
    rows = df.select(percent_text("x").alias("p"), fixed_text("x", 2).alias("f")).collect()
    assert [r.p for r in rows] == ["11.75%", "12.50%", "-3.20%", None, "123456700.50%"]
    assert [r.f for r in rows] == ["0.12", "0.13", "-0.03", None, "1234567.01"]


def test_approximate_counts_within_bounds(spark, tables):
    events = tables.app_events
    from pulsekit.operators import activity

    exact = {r.week_start: r.active_users for r in activity.weekly_active_users(events).collect()}
    est = {r.week_start: r.active_users for r in approx.approx_weekly_active_users(events).collect()}
    assert set(exact) == set(est)
    for week, n in exact.items():
        if n < 100:
            assert est[week] == n
        else:
            assert abs(est[week] - n) <= 0.05 * n
    exact_f = {r.ab_group: r for r in funnel.funnel_by_group(tables.app_users, events).collect()}
    for r in approx.approx_funnel_by_group(tables.app_users, events).collect():
        e = exact_f[r.ab_group]
        for c in ("users", "visited", "signed_up", "onboarded", "added_payment", "buyers"):
            n, got = getattr(e, c), getattr(r, c)
            assert got == n if n < 100 else abs(got - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_bound(spark, tables):
    users, payments = tables.app_users, tables.payments
    from pulsekit.operators.users import distinct_users, with_revenue

    payers = (
        with_revenue(distinct_users(users).where(F.col("ab_group").isNotNull()), payments)
        .where("is_buyer")
        .select("ab_group", F.col("revenue").cast("double").alias("revenue"))
        .toPandas()
    )
    for r in approx.approx_revenue_quantiles(users, payments).collect():
        values = sorted(payers.loc[payers.ab_group == r.ab_group, "revenue"])
        assert r.payers == len(values)
        for q, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            # With few payers no rank lies within 0.01 of every quantile; one rank of slack is the best possible.
            bound = max(0.01, 1 / len(values))
            assert any(abs(k / len(values) - q / 100) <= bound for k in ranks), (r.ab_group, q)


def test_bootstrap_is_deterministic_and_brackets_the_estimate(spark, tables):
    users, payments = tables.app_users, tables.payments
    a = approx.bootstrap_arpu_uplift_interval(users, payments, replicates=100).first()
    b = approx.bootstrap_arpu_uplift_interval(users, payments, replicates=100).first()
    assert a == b
    assert a.lower <= a.relative_uplift <= a.upper and a.replicates == 100


def test_label_variants_equal_python_strip_and_lower(spark, tables):
    frames = {"app_users": tables.app_users, "app_events": tables.app_events, "payments": tables.payments}
    expected = set()
    for table, column, labels in AUDITED_LABELS:
        counts = frames[table].where(F.col(column).isNotNull()).groupBy(column).count().collect()
        for r in counts:
            raw = r[column]
            canonical = raw.strip().lower()
            if raw != canonical:
                expected.add((table, column, raw, canonical, r["count"], canonical in labels))
    got = {tuple(r) for r in quality.label_variants_audit(*frames.values()).collect()}
    assert got == expected


def _ordered_funnel_pandas(users: pd.DataFrame, events: pd.DataFrame) -> dict:
    stages = ["visit", "signup", "onboarding_complete", "add_payment_method", "purchase"]
    ev = events[events.event_name.isin(stages) & events.user_id.notna() & events.event_time.notna()]
    per_user = {}
    for uid, g in ev.groupby("user_id"):
        times = {s: sorted(g.loc[g.event_name == s, "event_time"]) for s in stages}
        if not times["visit"]:
            per_user[uid] = 0
            continue
        t1 = times["visit"][0]
        deadline = t1 + dt.timedelta(days=7)
        reached, prev = 1, t1
        for s in stages[1:]:
            nxt = next((t for t in times[s] if t >= prev), None)
            if nxt is None or nxt > deadline:
                break
            reached, prev = reached + 1, nxt
        per_user[uid] = reached
    out = {}
    for r in users.drop_duplicates("user_id").itertuples():
        k = per_user.get(r.user_id, 0)
        key = r.ab_group if isinstance(r.ab_group, str) else None
        counts = out.setdefault(key, [0] * 6)
        counts[0] += 1
        for i in range(k):
            counts[i + 1] += 1
    return out


def test_ordered_funnel_equals_sequential_scan(spark, tables):
    users_pd = tables.app_users.toPandas()
    events_pd = tables.app_events.toPandas()
    expected = _ordered_funnel_pandas(users_pd, events_pd)
    got = {r.ab_group: list(r)[1:] for r in funnel.ordered_funnel(tables.app_users, tables.app_events).collect()}
    assert got == expected


def test_bootstrap_width_matches_delta_method(spark, tables):
    users, payments = tables.app_users, tables.payments
    from pulsekit.operators.users import distinct_users, with_revenue

    rev = (
        with_revenue(distinct_users(users).where(F.col("ab_group").isin("control", "test")), payments)
        .select("ab_group", F.col("revenue").cast("double").alias("revenue"))
        .toPandas()
    )
    stats = rev.groupby("ab_group")["revenue"].agg(["mean", "var", "count"])
    mc, mt = stats.loc["control", "mean"], stats.loc["test", "mean"]
    rel_var = stats.loc["test", "var"] / (stats.loc["test", "count"] * mt**2) + stats.loc["control", "var"] / (
        stats.loc["control", "count"] * mc**2
    )
    normal_width = 2 * 1.96 * (mt / mc) * math.sqrt(rel_var)
    got = approx.bootstrap_arpu_uplift_interval(users, payments, replicates=400).first()
    assert 0.6 * normal_width <= got.upper - got.lower <= 1.6 * normal_width


def test_rolling_window_edges_equal_brute_force(spark):
    from pulsekit.operators import activity
    from pulsekit.schemas import APP_EVENTS_SCHEMA

    # Made-up activity days for the test: before the period, gaps of exactly 7 and 8 days, the last day.
    days = {
        1: ["2025-12-27", "2026-01-03", "2026-01-11"],
        2: ["2026-01-01", "2026-01-01", "2026-01-07"],
        3: ["2026-05-31"],
        4: ["2025-12-20"],
    }
    rows, eid = [], 1
    for uid, ds in days.items():
        for d in ds:
            t = dt.datetime.fromisoformat(d + " 12:00:00")
            rows.append((eid, uid, t, "app_open", t))
            eid += 1
    events = spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    got = {r.activity_date: (r.active_users_1d, r.active_users_7d) for r in activity.rolling_active_users(events).collect()}
    start = dt.date(2026, 1, 1)
    for offset in range(151):
        day = start + dt.timedelta(days=offset)
        active = {u: {dt.date.fromisoformat(x) for x in ds} for u, ds in days.items()}
        one = sum(1 for s in active.values() if day in s)
        seven = sum(1 for s in active.values() if any(0 <= (day - x).days <= 6 for x in s))
        assert got[day] == (one, seven), day
