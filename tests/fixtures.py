"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pulsekit.schemas import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA, PAYMENTS_SCHEMA

# Revenue per user and how many users of each arm have it; a population whose
# experiment report has known published values.
PUBLISHED_HISTOGRAM = {
    "control": {0: 2708, 99: 182, 178: 100, 257: 22},
    "test": {0: 2637, 99: 212, 178: 100, 257: 33, 336: 4, 415: 2},
}
# Users reaching onboarding, payment method and purchase, per arm, in that order.
PUBLISHED_STAGES = {"control": (2218, 1024, 304), "test": (2113, 986, 351)}


def published_population(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Users, events and payments whose reports reproduce the published experiment results.

    Each buyer pays 99 once and the rest of their revenue in payments of 79.
    Every user visits and signs up; the first users of each arm reach the
    later stages.
    """
    users, events, payments = [], [], []
    uid, eid, tid = 100001, 1, 1
    start = dt.date(2026, 1, 1)
    for arm, hist in PUBLISHED_HISTOGRAM.items():
        onboard, payment_method, purchase = PUBLISHED_STAGES[arm]
        arm_users = []
        for revenue, n in sorted(hist.items(), key=lambda kv: -kv[0]):
            arm_users += [revenue] * n
        for i, revenue in enumerate(arm_users):
            signup = start + dt.timedelta(days=i % 90)
            users.append((uid, signup, arm, "organic", "web", "r", "25-34"))
            t0 = dt.datetime.combine(signup, dt.time(9, 0))
            names = ["visit", "signup"]
            if i < onboard:
                names.append("onboarding_complete")
            if i < payment_method:
                names.append("add_payment_method")
            if i < purchase:
                names.append("purchase")
            for k, name in enumerate(names):
                t = t0 + dt.timedelta(hours=k)
                events.append((eid, uid, t, name, t + dt.timedelta(minutes=1)))
                eid += 1
            if revenue:
                amounts = [Decimal("99.00")] + [Decimal("79.00")] * ((revenue - 99) // 79)
                for j, amount in enumerate(amounts):
                    payments.append((tid, uid, signup + dt.timedelta(days=7 * j), amount, "basic"))
                    tid += 1
            uid += 1
    return (
        spark.createDataFrame(users, APP_USERS_SCHEMA),
        spark.createDataFrame(events, APP_EVENTS_SCHEMA),
        spark.createDataFrame(payments, PAYMENTS_SCHEMA),
    )


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def edge_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Six users and an unknown one covering skipped stages, refunds, both week clamps and no facts."""
    users = [
        (1, dt.date(2026, 1, 4), "control", "organic", "web", "r", "18-24"),
        (2, dt.date(2026, 1, 5), "control", "organic", "web", "r", "18-24"),
        (3, dt.date(2026, 1, 5), "control", "email", "ios", "r", "18-24"),
        (4, dt.date(2026, 1, 11), "test", "organic", "web", "r", "18-24"),
        (5, dt.date(2026, 1, 7), "test", "email", "android", "r", "18-24"),
        (6, dt.date(2026, 1, 6), "test", "email", "ios", "r", "18-24"),
    ]
    raw_events = [
        (1, "visit", "2026-01-04 10:00"),
        (1, "signup", "2026-01-04 11:00"),
        (1, "app_open", "2026-01-05 00:00"),
        (1, "purchase", "2026-01-06 09:00"),
        (2, "visit", "2026-01-05 08:00"),
        (2, "visit", "2026-01-05 09:00"),
        (2, "app_open", "2025-12-30 12:00"),
        (4, "signup", "2026-01-11 20:00"),
        (4, "onboarding_complete", "2026-01-11 21:00"),
        (4, "add_payment_method", "2026-01-12 20:00"),
        (4, "purchase", "2026-01-13 20:00"),
        (4, "app_open", "2026-03-10 20:00"),
        (99, "app_open", "2026-01-06 10:00"),
    ]
    events = [
        (i + 1, uid, _t(ts), name, _t(ts) + dt.timedelta(minutes=5)) for i, (uid, name, ts) in enumerate(raw_events)
    ]
    payments = [
        (1, 1, dt.date(2026, 1, 6), Decimal("99.00"), "basic"),
        (2, 4, dt.date(2026, 1, 13), Decimal("99.00"), "basic"),
        (3, 4, dt.date(2026, 2, 13), Decimal("79.00"), "basic"),
        (4, 5, dt.date(2026, 1, 8), Decimal("50.00"), "plus"),
        (5, 5, dt.date(2026, 1, 9), Decimal("-50.00"), "plus"),
        (6, 99, dt.date(2026, 1, 6), Decimal("99.00"), "basic"),
    ]
    return (
        spark.createDataFrame(users, APP_USERS_SCHEMA),
        spark.createDataFrame(events, APP_EVENTS_SCHEMA),
        spark.createDataFrame(payments, PAYMENTS_SCHEMA),
    )
