"""Users' ways through the product: common paths, what leads to a purchase, and what came before a payment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.operators.activity import following_events
from pulsekit.operators.clean import possible_time
from pulsekit.operators.quality import canonical_label
from pulsekit.schemas import EVENT_NAMES
from pulsekit.sources.storage import kept

#: Timelines with more events are spread over several tasks, and shortened before they are put into one row.
LONG_TIMELINE = 2_000

#: A path's longer forms are sought in one task only if the timelines after it hold no more events than this in all.
LOCAL_EVENTS = 100_000

LAST_EVENT_BEFORE_PAYMENT_SQL = """
WITH e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS nth FROM app_events)
    WHERE nth = 1 AND event_time >= TIMESTAMP '2025-12-01' AND event_time <= ingested_at
), p AS (
    SELECT transaction_id, min(user_id) AS user_id, min(payment_date) AS payment_date, min(amount) AS amount
    FROM payments GROUP BY transaction_id
), r AS (
    SELECT p.*, e.event_id, e.event_name, e.event_time,
        row_number() OVER (PARTITION BY p.transaction_id ORDER BY e.event_time DESC NULLS LAST, e.event_id DESC) AS nth
    FROM p LEFT JOIN e ON e.user_id = p.user_id AND e.event_time < CAST(p.payment_date AS TIMESTAMP)
)
SELECT transaction_id, user_id, payment_date, amount, event_id AS last_event_id, event_name AS last_event_name,
    event_time AS last_event_time, CAST(date_diff('day', CAST(event_time AS DATE), payment_date) AS INTEGER) AS idle_days
FROM r WHERE nth = 1"""


def first_deliveries(app_events: DataFrame) -> DataFrame:
    """Events of known users and times, under their canonical names; of repeated deliveries only the earliest."""
    known = app_events.where("user_id is not null and event_time is not null")
    first = known.groupBy("event_id").agg(F.min_by(F.struct("user_id", "event_time", "event_name"), "ingested_at").alias("e"))
    return first.select("event_id", "e.user_id", "e.event_time", canonical_label(F.col("e.event_name")).alias("event_name"))


def last_event_before_payment(app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment with the user's last event before the payment day, and the days since.

    Events are reduced to the last one of each user and day, and payments to
    their days. Both then lie on one line per user, on which each payment day
    looks back to the nearest event; no event meets more than one payment.
    """
    delivered = app_events.groupBy("event_id").agg(F.min_by(F.struct("user_id", "event_time", "event_name", "ingested_at"), "ingested_at").alias("e")).select("event_id", "e.*")
    last = F.max(F.struct("event_time", "event_id", "event_name")).alias("last")
    daily = delivered.where(F.col("user_id").isNotNull() & possible_time()).groupBy("user_id", F.to_date("event_time").alias("day")).agg(last)
    posted = payments.dropDuplicates(["transaction_id"]).drop("product_type")
    days = posted.where("payment_date is not null").select("user_id", F.col("payment_date").alias("day")).distinct()
    # A payment day comes before the events of that day, so it never sees them.
    line = daily.withColumn("event", F.lit(1)).unionByName(days.withColumn("event", F.lit(0)), allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy("day", "event").rowsBetween(Window.unboundedPreceding, -1)
    seen = line.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("event = 0 and last is not null")
    seen = kept(seen.select("user_id", F.col("day").alias("payment_date"), "last"), "last_event_before_payment")
    return posted.join(seen, ["user_id", "payment_date"], "left").select(
        "transaction_id",
        "user_id",
        "payment_date",
        "amount",
        F.col("last.event_id").alias("last_event_id"),
        F.col("last.event_name").alias("last_event_name"),
        F.col("last.event_time").alias("last_event_time"),
        F.datediff("payment_date", F.to_date("last.event_time")).alias("idle_days"),
    )


def removal_effects(moves: dict[tuple[str, str], int], start: str, goal: str, end: str) -> dict[str, float | None]:
    """For each state between, the share of the chance to reach ``goal`` from ``start`` that is lost without it.

    ``moves`` counts the steps from one state to another. Without a state, steps
    into it lead to ``end``. Null where the goal is never reached.
    """
    states = sorted({s for move in moves for s in move} - {goal, end})
    at = {s: i for i, s in enumerate(states)}
    steps, wins = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (source, target), n in moves.items():
        if target in at:
            steps[at[source], at[target]] += n
        elif target == goal:
            wins[at[source]] += n
    totals = np.array([sum(n for (source, _), n in moves.items() if source == s) for s in states], float)
    steps, wins = steps / totals[:, None], wins / totals

    def chance(removed: int | None) -> float:
        left = steps.copy()
        if removed is not None:
            left[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(states)) - left, wins)[at[start]])

    whole = chance(None) if states else 0.0
    return {s: 1 - chance(at[s]) / whole if whole else None for s in states if s != start}


def until_purchase(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each user's events up to ``bought``, their first purchase; all events of those without one.

    ``users`` has ``user_id, bought`` and the number of events ``n``. The few
    users with very many events are broadcast, so no task gets all of theirs.
    """
    ends = users.select("user_id", "bought")
    busy = F.broadcast(users.where(F.col("n") > LONG_TIMELINE).select("user_id", "bought"))
    others = events.join(busy.select("user_id"), "user_id", "left_anti").join(ends, "user_id")
    return events.join(busy, "user_id").unionByName(others).where("bought is null or struct(event_time, event_id) <= bought")


def purchase_path_attribution(app_events: DataFrame) -> DataFrame:
    """``event_name, users, removal_effect, attributed_purchases``: what each kind of event contributes to first purchases.

    Users move from event to event until their first purchase or their last
    event. An event's effect is the share of purchases that would be lost if
    every user reaching it left; purchases are credited in proportion.
    """
    events = kept(first_deliveries(app_events).where(F.col("event_name").isin(*EVENT_NAMES)), "purchase_paths")
    bought = F.min(F.when(F.col("event_name") == "purchase", F.struct("event_time", "event_id"))).alias("bought")
    users = kept(events.groupBy("user_id").agg(F.count("*").alias("n"), bought, F.min(F.struct("event_time", "event_id", "event_name")).alias("first"), F.max(F.struct("event_time", "event_id", "event_name")).alias("last")), "purchase_path_ends")
    path = until_purchase(events, users)
    start = users.select(F.lit("start").alias("from_event"), F.col("first.event_name").alias("to_event"))
    end = users.where("bought is null").select(F.col("last.event_name").alias("from_event"), F.lit("exit").alias("to_event"))
    # From here on there are at most a dozen states.
    moves = following_events(path).drop("user_id").unionByName(start).unionByName(end).groupBy("from_event", "to_event").agg(F.count("*").alias("n")).collect()
    effects = removal_effects({(r.from_event, r.to_event): r.n for r in moves}, "start", "purchase", "exit")
    purchases, total = sum(r.n for r in moves if r.to_event == "purchase"), sum(x or 0.0 for x in effects.values())
    rows = [(name, effect, purchases * effect / total if effect is not None and total else None) for name, effect in effects.items()]
    effects = app_events.sparkSession.createDataFrame(rows, "event_name string, removal_effect double, attributed_purchases double")
    reached = path.where("event_name <> 'purchase'").groupBy("event_name", "user_id").agg(F.lit(1)).groupBy("event_name").agg(F.count("*").alias("users"))
    return reached.join(F.broadcast(effects), "event_name").select("event_name", "users", "removal_effect", "attributed_purchases")


def _shortened(longest: int) -> object:
    """Leaves out events that no path of up to ``longest`` events needs; rows come sorted by ``line``, then time.

    An event matters only if some path ends there that could not have ended
    earlier. The shortest such path goes through an event after the last one of
    the same name, so one number per name is enough to know its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, shortest = None, {}
        for batch in batches:
            keep = []
            for own, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != line:
                    line, shortest = own, {}
                length = shortest.get(name, 0) + 1
                shortest = {other: min(length, least) for other, least in shortest.items()} | {name: length}
                keep.append(length <= longest)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def frequent_event_paths(app_events: DataFrame, least_share: int = 100, long_timeline: int = LONG_TIMELINE) -> DataFrame:
    """``path, users, share``: every sequence of event names that one user in ``least_share``, and at least two, went through.

    Other events may lie between those of a path. No path that so many users
    share can be longer than that many users' timelines, so a very long
    timeline is cut, day by day and then as a whole, to what such paths need.
    Paths that many users share are counted where the timelines lie, so no task
    gathers the timelines of all their users.
    """
    events = kept(first_deliveries(app_events), "timelines")
    lengths = kept(events.groupBy("user_id").agg(F.count("*").alias("n")), "timeline_lengths")
    empty = app_events.sparkSession.createDataFrame([], "path array<string>, users bigint, share double")
    users = lengths.count()
    least = max(2, -(-users // least_share))
    # One row for each different length, longest first.
    longest, reached = 0, 0
    for row in lengths.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        longest, reached = row.n, reached + row["count"]
        if reached >= least:
            break
    common = events.groupBy("event_name", "user_id").agg(F.lit(1)).groupBy("event_name").count().where(F.col("count") >= least)
    # Each user has few different names, so few names can be common.
    names = [r.event_name for r in common.select("event_name").collect()]
    if users < 2 or not names:
        return empty
    events = events.where(F.col("event_name").isin(*names))
    # At most one user for every long_timeline events. Without a shuffle, no task gets all events of one user.
    long_users = F.broadcast(lengths.where(F.col("n") > long_timeline).select("user_id"))
    long = events.join(long_users, "user_id", "left_semi").select(F.concat_ws("/", "user_id", F.to_date("event_time")).alias("line"), "event_name", "user_id", "event_time", "event_id")
    for line in ("line", F.col("user_id").cast("string").alias("line")):
        long = long.select(line, "event_name", "user_id", "event_time", "event_id")
        long = long.repartition("line").sortWithinPartitions("line", "event_time", "event_id").mapInArrow(_shortened(longest), long.schema)
    rows = events.join(long_users, "user_id", "left_anti").unionByName(long.drop("line"))
    steps = F.sort_array(F.collect_list(F.struct("event_time", "event_id", "event_name")))["event_name"]
    sequences = rows.groupBy("user_id").agg(F.transform(steps, lambda name: F.array(name)).alias("sequence"))
    sequences = kept(sequences.select("sequence"), "event_sequences")
    # Half a user less, so that rounding can't ask for one more.
    found = PrefixSpan(minSupport=(least - 0.5) / sequences.count(), maxPatternLength=longest, maxLocalProjDBSize=LOCAL_EVENTS).findFrequentSequentialPatterns(sequences)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("users"), (F.col("freq") / F.lit(users)).alias("share"))
