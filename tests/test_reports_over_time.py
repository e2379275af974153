"""Refund matching, random splits and the report history, against brute force and their own laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pulsekit.operators.refunds import refund_matching
from pulsekit.operators.simulation import aa_test_simulation
from pulsekit.plans.history import add_reports
from pulsekit.schemas import TABLE_SCHEMAS
from pulsekit.sources.tables import Tables, read_tables
from tests.conftest import tables_root

DAY = dt.date(2026, 2, 1)


def matched_by_hand(rows):
    """Every refund in order against all charges, one by one."""
    known = {r[0]: r for r in rows}.values()
    product = lambda r: r[4] and r[4].strip().lower()
    left = {r[0]: r[3] for r in known if r[3] and r[3] > 0 and r[2]}
    found = {}
    for refund in sorted((r for r in known if r[3] and r[3] < 0), key=lambda r: (r[2] or dt.date.min, r[0])):
        size = -refund[3]
        fitting = [
            (c[2], c[0]) for c in known
            if refund[2] and c[0] in left and c[1] == refund[1] and product(c) == product(refund) and c[2] <= refund[2] and left[c[0]] >= size
        ]
        day, charge = max(fitting, default=(None, None))
        if charge is not None:
            left[charge] -= size
        found[refund[0]] = (refund[1], refund[2], size, charge, day, (refund[2] - day).days if day else None, left.get(charge))
    return found


def test_refunds_match_brute_force(spark):
    draw = random.Random(3)
    rows = []
    for number in range(1500):
        amount = draw.choice([10, 10, 20, 30, -5, -10, -20, 0, None])
        day = draw.choice([None, *(DAY + dt.timedelta(days=i) for i in range(40))])
        # One user holds a third of all rows.
        user = 1 if draw.random() < 0.33 else draw.randint(2, 60)
        rows.append((number, user, day, None if amount is None else Decimal(amount), draw.choice(["basic", "Basic ", "plus", None])))
    rows += rows[::7]
    found = refund_matching(spark.createDataFrame(rows, TABLE_SCHEMAS["payments"]).repartition(5)).collect()
    want = matched_by_hand(rows)
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert refund_matching(spark.createDataFrame([], TABLE_SCHEMAS["payments"])).count() == 0


def test_random_splits_rarely_raise_an_alarm(spark):
    tables = read_tables(spark, f"{tables_root()}/sf0.01")
    rows = aa_test_simulation(tables.app_users, tables.payments).collect()
    assert sorted(r.split for r in rows) == list(range(1, 1001))
    assert len({(r.a_users + r.b_users, r.a_buyers + r.b_buyers, r.a_revenue + r.b_revenue) for r in rows}) == 1
    for test in ("conversion_p_value", "revenue_p_value"):
        assert 10 <= sum(r[test] < 0.05 for r in rows) <= 80
    again = aa_test_simulation(tables.app_users.repartition(7), tables.payments.repartition(3)).collect()
    assert sorted(again) == sorted(rows)


def test_a_split_agrees_with_the_rank_test_of_its_users(spark):
    # Two users: whatever the split, the halves are empty or hold one user each.
    users = spark.createDataFrame([(i, DAY, "test", None, None, None, None) for i in (1, 2)], TABLE_SCHEMAS["app_users"])
    payments = spark.createDataFrame([(1, 1, DAY, Decimal(5), "plus")], TABLE_SCHEMAS["payments"])
    for r in aa_test_simulation(users, payments, splits=40).collect():
        assert r.revenue_p_value == (1.0 if r.a_users == 1 else None)
    empty = aa_test_simulation(users.limit(0), payments, splits=3).collect()
    assert [(r.a_users, r.b_users, r.revenue_p_value, r.conversion_p_value) for r in empty] == [(0, 0, None, None)] * 3


def test_history_keeps_old_reports_and_adds_missed_days(spark, scratch):
    tables = read_tables(spark, f"{tables_root()}/sf0.001")
    folder, last = f"{scratch}/reports", dt.date(2026, 1, 20)
    whole = {tuple(r) for r in add_reports(tables, f"{scratch}/whole", dt.date(2026, 1, 25)).collect()}
    first = {tuple(r) for r in add_reports(tables, folder, last).collect()}
    assert len(first) == 40 and first == {r for r in whole if r[0] <= last}
    # The users who came by then are gone from the table: only new and repeated days notice.
    changed = Tables(tables.app_users.where(F.col("signup_date") > F.lit(last)), tables.app_events, tables.payments)
    later = {tuple(r) for r in add_reports(changed, folder, dt.date(2026, 1, 22), again=[dt.date(2026, 1, 5)]).collect()}
    assert {r for r in later if r[0] <= last and r[0] != dt.date(2026, 1, 5)} == {r for r in first if r[0] != dt.date(2026, 1, 5)}
    assert [r[2] for r in later if r[0] == dt.date(2026, 1, 5)] == [0, 0] and len(later) == 44
