"""Core reports equal the reference statements on small random tables full of awkward rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from pulsekit.schemas import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA, PAYMENTS_SCHEMA
from tests.compare import assert_same_rows, duckdb_rows

from tests.test_reference_sql import CASES as ALL_CASES

# Every report with a reference statement, except those that write data or stream.
WRITERS = {"export_sorted_events", "csv_round_trip", "funnel_csv_export", "ingest_raw_tables", "report_bundle"}
CASES = {n: c for n, c in ALL_CASES.items() if not n.startswith("stream_") and n not in WRITERS}

ARMS = ["control", "test", "Control", " test", "test ", None]
CHANNELS = ["organic", "email", "paid_search", None, "Email "]
PLATFORMS = ["web", "ios", "android", None, " web"]
NAMES = ["visit", "signup", "onboarding_complete", "add_payment_method", "purchase", "app_open", "error", "APP_OPEN"]


def _random_tables(seed: int):
    """Made-up users, events and payments for the test, with nulls, copies, variants and a heavy user."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    users = []
    for uid in range(1, 61):
        signup = None if rng.random() < 0.05 else (start + dt.timedelta(days=rng.randrange(90))).date()
        row = (uid, signup, rng.choice(ARMS[:2] * 4 + ARMS), rng.choice(CHANNELS), rng.choice(PLATFORMS), "r", "25-34")
        users.append(row)
        if rng.random() < 0.05:
            users.append(row)
    events, eid = [], 1
    for _ in range(700):
        uid = 1 if rng.random() < 0.3 else rng.choice([None, 99, *range(1, 61)])
        t = None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(150 * 24 * 60))
        ing = (t or start) + dt.timedelta(minutes=rng.choice([0, 1, 5, 90, 3000]))
        if t is not None and rng.random() < 0.01:
            t = dt.datetime(2036, 2, 7)
        row = (eid, uid, t, rng.choice(NAMES), ing)
        events.append(row)
        if rng.random() < 0.03:
            events.append(row)
        if rng.random() < 0.03:
            events.append((eid, uid, t, row[3], ing + dt.timedelta(hours=5)))
        eid += 1
    payments = []
    for tid in range(1, 120):
        uid = rng.choice([99, *range(1, 61)])
        day = None if rng.random() < 0.03 else (start + dt.timedelta(days=rng.randrange(150))).date()
        amount = None if rng.random() < 0.03 else Decimal(rng.choice(["99.00", "79.00", "-99.00", "0.00", "49.50", "149.00"]))
        row = (tid, uid, day, amount, rng.choice(["basic", "plus", None]))
        payments.append(row)
        if rng.random() < 0.03:
            payments.append(row)
    return users, events, payments


@pytest.fixture(scope="module", params=[3, 11, 29])
def random_dir(spark, request):
    users, events, payments = _random_tables(request.param)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(users, APP_USERS_SCHEMA).coalesce(1).write.parquet(f"{folder}/app_users.parquet")
    spark.createDataFrame(events, APP_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/app_events.parquet")
    spark.createDataFrame(payments, PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/payments.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_random_tables_match_reference(spark, random_dir, name):
    job, sql = CASES[name]
    df = job(spark, random_dir)
    columns, rows = duckdb_rows(random_dir, sql)
    assert_same_rows(df.collect(), df.columns, columns, rows)
