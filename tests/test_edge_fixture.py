"""Reports on six hand-made users covering skipped stages, refunds, unknown users and both clamps."""

from __future__ import annotations

import datetime as dt

from pulsekit.operators import funnel, revenue
from tests.fixtures import edge_tables


def test_funnel_counts(spark):
    users, events, _ = edge_tables(spark)
    rows = {
        r.ab_group: (r.users, r.visited, r.signed_up, r.onboarded, r.added_payment, r.buyers)
        for r in funnel.funnel_by_group(users, events).collect()
    }
    assert rows == {"control": (3, 2, 1, 0, 0, 1), "test": (3, 0, 1, 1, 1, 1)}


def test_group_and_segment_metrics(spark):
    users, _, payments = edge_tables(spark)
    rows = {r.ab_group: (r.users, r.buyers, r.revenue) for r in revenue.group_metrics(users, payments).collect()}
    assert rows == {"control": (3, 1, 99.0), "test": (3, 1, 178.0)}
    segments = [(r.channel, r.platform, r.users, r.buyers, r.revenue) for r in revenue.segment_metrics(users, payments).collect()]
    assert segments == [
        ("organic", "web", 3, 2, 277.0),
        ("email", "android", 1, 0, 0.0),
        ("email", "ios", 2, 0, 0.0),
    ]


def test_ordered_funnel_steps_never_increase(spark):
    users, events, _ = edge_tables(spark)
    rows = {r.ab_group: r for r in funnel.ordered_funnel(users, events).collect()}
    control = rows["control"]
    assert (control.users, control.step_visit, control.step_signup) == (3, 2, 1)
    assert control.step_onboarding == 0 and control.step_purchase == 0
    test = rows["test"]
    assert test.step_visit == 0 and test.step_purchase == 0
