"""Paths, attribution, sessions and summaries, against answers worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import journeys
from pulsekit.schemas import TABLE_SCHEMAS
from pulsekit.sources.tables import read_tables
from pulsekit.streaming import jobs as streaming
from tests.conftest import tables_root

START = dt.datetime(2026, 2, 1)


def timelines(spark, users):
    """An event log in which each user has these events, an hour apart."""
    rows = [(100 * u + i, u, START + dt.timedelta(hours=i), name, START + dt.timedelta(days=9)) for u, names in users.items() for i, name in enumerate(names)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["app_events"])


@pytest.mark.parametrize("long_timeline", [3, 2000])
def test_frequent_paths_match_brute_force(spark, long_timeline):
    draw = random.Random(4)
    users = {u: [draw.choice(["visit", "signup", "app_open"]) for _ in range(draw.randint(1, 6))] for u in range(30)}
    users[30] = [draw.choice(["visit", "app_open", "error"]) for _ in range(60)]
    counts = Counter(path for names in users.values() for path in {p for n in range(1, 7) for p in combinations(names, n)})
    want = {path: n for path, n in counts.items() if n >= 4}
    events = timelines(spark, users)
    repeated = events.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 day")).withColumn("event_name", F.lit("logout"))
    found = journeys.frequent_event_paths(events.union(repeated), least_share=10, long_timeline=long_timeline).collect()
    assert {tuple(r.path): r.users for r in found} == want and len(found) == len(want)
    assert all(abs(r.share - r.users / 31) < 1e-12 for r in found)


def test_timelines_of_a_common_path_are_not_gathered_in_one_task(spark, monkeypatch):
    users = {u: ["visit", "signup", "app_open", "visit"][u % 2 :] for u in range(40)}
    monkeypatch.setattr(journeys, "LOCAL_EVENTS", 1, raising=False)
    found = journeys.frequent_event_paths(timelines(spark, users))
    # PrefixSpan gathers timelines by path with groupByKey; here every path has too many events for that.
    assert "groupByKey" not in found._jdf.rdd().toDebugString()
    counts = Counter(path for names in users.values() for path in {p for n in range(1, 5) for p in combinations(names, n)})
    assert {tuple(r.path): r.users for r in found.collect()} == counts


def test_attribution_of_a_chain_solved_by_hand(spark):
    # Half of the users go from a visit to a purchase, directly or after an error; see the steps below.
    users = {1: ["visit", "purchase", "error"], 2: ["visit", "error", "purchase"], 3: ["visit"], 4: ["visit", "error"]}
    events = timelines(spark, users)
    got = {r.event_name: r for r in journeys.purchase_path_attribution(events).collect()}
    # visit leads to purchase 1/4, error 2/4, exit 1/4; error leads to purchase 1/2. All reach: 1/4 + 1/4; without errors: 1/4.
    assert (got["visit"].users, got["visit"].removal_effect) == (4, 1.0)
    assert got["error"].users == 2 and abs(got["error"].removal_effect - 0.5) < 1e-12
    assert abs(got["visit"].attributed_purchases - 4 / 3) < 1e-12 and abs(got["error"].attributed_purchases - 2 / 3) < 1e-12
    none = journeys.purchase_path_attribution(events.where("event_name <> 'purchase'")).collect()
    assert len(none) == 2 and all(r.removal_effect is None and r.attributed_purchases is None for r in none)
    assert journeys.purchase_path_attribution(events.limit(0)).count() == 0


def test_a_very_long_timeline_is_not_brought_into_one_task(spark):
    events = timelines(spark, {1: ["visit"] * 3000 + ["purchase", "error"], 2: ["visit", "purchase", "error"], 3: ["visit"]}).repartition(6)
    bought = F.min(F.when(F.col("event_name") == "purchase", F.struct("event_time", "event_id"))).alias("bought")
    path = journeys.until_purchase(events, events.groupBy("user_id").agg(F.count("*").alias("n"), bought))
    assert {r.user_id: r["count"] for r in path.groupBy("user_id").count().collect()} == {1: 3001, 2: 2, 3: 1}
    assert path.where("user_id = 1").groupBy(F.spark_partition_id()).count().count() > 1


def test_attributed_purchases_sum_to_all(spark):
    events = read_tables(spark, os.path.join(tables_root(), "sf0.01")).app_events
    total = journeys.purchase_path_attribution(events).agg(F.sum("attributed_purchases")).first()[0]
    buyers = journeys.first_deliveries(events).where("event_name = 'purchase'").select("user_id").distinct().count()
    assert abs(total - buyers) < 1e-6


def test_late_events_join_stored_sessions(spark, scratch):
    at = [START + dt.timedelta(minutes=m) for m in (0, 50, 25, 200)]
    arrivals = [[(1, 5, at[0], "visit", at[1]), (2, 5, at[1], "visit", at[1])], [(3, 5, at[2], "visit", at[3]), (2, 5, at[3], "visit", at[3])]]
    for rows, sessions in zip(arrivals, ([(at[0], at[0], 1), (at[1], at[1], 1)], [(at[0], at[1], 3)])):
        spark.createDataFrame(rows, TABLE_SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        for _ in range(2):
            found = streaming.stream_user_sessions(spark, streaming.event_stream(spark, f"{scratch}/log"), f"{scratch}/job")
            assert sorted((r.session_start, r.session_end, r.events) for r in found.collect()) == sessions
