"""Activity over the event log: active users per day and week, user profiles and timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import hour_start, week_start
from pulsekit.operators.users import REVENUE_TYPE, distinct_users
from pulsekit.schemas import ACTIVE_EVENTS, STUDY_END, STUDY_START

#: A longer pause ends a session.
SESSION_GAP_MINUTES = 30


def _known_user_time(app_events: DataFrame) -> DataFrame:
    return app_events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def weekly_active_users(app_events: DataFrame, active_events: Sequence[str] = ACTIVE_EVENTS) -> DataFrame:
    """Distinct users with an activity event per Monday-starting week, known to the user table or not."""
    return (
        _known_user_time(app_events)
        .where(F.col("event_name").isin(*active_events))
        .groupBy(week_start("event_time").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def daily_active_users(app_events: DataFrame) -> DataFrame:
    """Distinct users and event rows per calendar day of the event time."""
    return (
        _known_user_time(app_events)
        .groupBy(F.to_date("event_time").alias("activity_date"))
        .agg(F.count_distinct("user_id").alias("active_users"), F.count("*").alias("events"))
    )


def rolling_active_users(
    app_events: DataFrame, days: int = 7, start: str = STUDY_START, end: str = STUDY_END
) -> DataFrame:
    """Distinct users active on each day and in the ``days`` days ending on it, for every day of a period.

    A user active on day d counts for the days d .. d + days - 1. Each user's
    covered days are merged into disjoint intervals by a window over the
    user's distinct active days (at most one row per calendar day, however
    many events the user has). Every interval adds +1 on its first covered
    day and -1 after its last; a running sum over the calendar then gives the
    distinct users of each day's window, with no copy of any row per day.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    pairs = (
        _known_user_time(app_events)
        .select("user_id", F.to_date("event_time").alias("day"))
        .where((F.col("day") >= F.date_sub(first, days - 1)) & (F.col("day") <= last))
        .distinct()
    )
    per_user = Window.partitionBy("user_id").orderBy("day")
    starts = F.when(
        F.coalesce(F.datediff("day", F.lag("day").over(per_user)) > F.lit(days), F.lit(True)), F.lit(1)
    ).otherwise(F.lit(0))
    intervals = (
        pairs.withColumn("interval", F.sum(starts).over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "interval")
        .agg(F.min("day").alias("from_day"), F.date_add(F.max("day"), days - 1).alias("to_day"))
        .where(F.col("to_day") >= first)
    )
    deltas = (
        intervals.select(F.greatest(F.col("from_day"), first).alias("activity_date"), F.lit(1).alias("delta"))
        .unionByName(
            intervals.where(F.col("to_day") < last).select(
                F.date_add("to_day", 1).alias("activity_date"), F.lit(-1).alias("delta")
            )
        )
        .groupBy("activity_date")
        .agg(F.sum("delta").alias("delta"))
    )
    same_day = (
        pairs.where(F.col("day") >= first)
        .groupBy(F.col("day").alias("activity_date"))
        .agg(F.count("*").alias("active_users_1d"))
    )
    calendar = app_events.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("activity_date"))
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(deltas, "activity_date", "left")
        .join(same_day, "activity_date", "left")
        .select(
            "activity_date",
            F.coalesce(F.col("active_users_1d"), F.lit(0)).cast("long").alias("active_users_1d"),
            F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long").alias(f"active_users_{days}d"),
        )
    )


def time_to_first_purchase(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Users per arm by days from signup to their first timed purchase event (may be negative)."""
    first = (
        app_events.where(
            (F.col("event_name") == "purchase") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_purchase"))
    )
    users = distinct_users(app_users).where(F.col("signup_date").isNotNull() & F.col("ab_group").isNotNull())
    return (
        users.join(first, "user_id")
        .groupBy("ab_group", F.datediff(F.to_date("first_purchase"), F.col("signup_date")).alias("days_to_purchase"))
        .agg(F.count("*").alias("buyers"))
    )


def user_activity_profile(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per user: event counts, first and last event, active days, app opens, payments and revenue.

    Active days come from a set of dates, which the calendar bounds, so only
    event ids need a distinct count and no event row is multiplied.
    """
    events = (
        app_events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.size(F.collect_set(F.to_date("event_time"))).cast("long").alias("active_days"),
            F.count_if(F.col("event_name") == "app_open").alias("app_opens"),
        )
    )
    pays = (
        payments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("transaction_id").alias("payments"), F.sum("amount").alias("revenue"))
    )
    zero = F.lit(0).cast("long")
    return (
        distinct_users(app_users)
        .select("user_id")
        .join(events, "user_id", "left")
        .join(pays, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("events", zero).alias("events"),
            F.coalesce("distinct_events", zero).alias("distinct_events"),
            "first_event_time",
            "last_event_time",
            F.coalesce("active_days", zero).alias("active_days"),
            F.coalesce("app_opens", zero).alias("app_opens"),
            F.coalesce("payments", zero).alias("payments"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def event_transition_counts(app_events: DataFrame) -> DataFrame:
    """How often one event name directly follows another in a user's timeline."""
    return (
        following_events(_known_user_time(app_events))
        .groupBy("from_event", "to_event", "user_id")
        .agg(F.count("*").alias("n"))
        .groupBy("from_event", "to_event")
        .agg(F.sum("n").alias("transitions"), F.count("*").alias("users"))
    )


def following_events(events: DataFrame) -> DataFrame:
    """``user_id, from_event, to_event`` for every event that directly follows another of the same user.

    Events are ordered per user by time, then id. To keep a heavy user's
    timeline out of a single task, the timeline is cut into hour chunks: one
    window over ``(user, hour)`` yields the consecutive pairs inside each
    chunk and marks each chunk's first and last event. Stored copies of an
    event share its content, so they sit next to each other in that order and
    the same pass skips them, with no separate deduplication shuffle. A second
    window, over the edge rows only (at most two per user and hour), links
    each chunk's first event to the last event of the previous non-empty chunk.
    """
    events = events.select("user_id", "event_id", "event_time", "event_name").withColumn("chunk", hour_start("event_time"))
    inside = Window.partitionBy("user_id", "chunk").orderBy("event_time", "event_id")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_id = F.lag("event_id").over(inside)
    marked = events.select(
        "user_id",
        "chunk",
        "event_name",
        F.lag("event_name").over(inside).alias("prev_name"),
        prev_id.isNull().alias("is_first"),
        (prev_id == F.col("event_id")).alias("is_copy"),
        (F.last("event_id").over(whole) == F.col("event_id")).alias("is_last"),
    ).where(~F.coalesce(F.col("is_copy"), F.lit(False)))
    within = marked.where(~F.col("is_first")).select(
        "user_id", F.col("prev_name").alias("from_event"), F.col("event_name").alias("to_event")
    )
    edges = marked.where(F.col("is_first") | F.col("is_last")).withColumn(
        "pos", F.when(F.col("is_first"), F.lit(0)).otherwise(F.lit(1))
    )
    across_w = Window.partitionBy("user_id").orderBy("chunk", "pos")
    across = (
        edges.select(
            "user_id",
            "is_first",
            F.lag("event_name").over(across_w).alias("from_event"),
            F.col("event_name").alias("to_event"),
            F.lag("chunk").over(across_w).alias("prev_chunk"),
        )
        .where(F.col("is_first") & F.col("prev_chunk").isNotNull())
        .select("user_id", "from_event", "to_event")
    )
    return within.unionByName(across)


def top_active_users(app_users: DataFrame, app_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most event rows, their share of all rows and whether they are known.

    The share's denominator, all rows including those without a user, is a
    scalar subquery; the known flag comes from a semi-join of the user table
    with the broadcast top ``k`` ids.
    """
    total = app_events.select(F.count("*").alias("n"))
    top = (
        app_events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("events"))
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(k)
    )
    # At most k ids: broadcast them and keep the users that match, instead of
    # shuffling every user id to meet ten rows.
    known_ids = (
        app_users.select("user_id")
        .join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id"))).alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total.scalar()).alias("share"),
    )
    return (
        ranked.join(known_ids, "user_id", "left")
        .select("rank", "user_id", "events", "share", F.coalesce(F.col("known"), F.lit(False)).alias("known"))
    )


def user_sessions(app_events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: a user's events, each at most ``gap_minutes`` after the one before.

    Repeated deliveries of an event count once, with the earliest arrival.
    """
    first = F.min_by(F.struct("user_id", "event_time"), "ingested_at")
    events = _known_user_time(app_events).groupBy("event_id").agg(first.alias("e")).select("e.*")
    return session_report(session_pieces(events, gap_minutes), gap_minutes)


def session_pieces(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``user_id, start, end, n``: sessions cut inside each (user, hour), so a heavy user's events spread over many tasks."""
    rows = events.select("user_id", hour_start("event_time").alias("hour"), F.col("event_time").alias("start"), F.col("event_time").alias("end"), F.lit(1).cast("bigint").alias("n"))
    return _joined(rows, gap_minutes, "user_id", "hour").select("user_id", "start", "end", "n")


def session_report(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from pieces of them, in any order and from any number of sources; pieces may overlap."""
    sessions = _joined(pieces, gap_minutes, "user_id")
    seconds = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / F.lit(1e6)
    return sessions.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("events"), seconds.alias("duration_seconds"))


def _joined(pieces: DataFrame, gap_minutes: int, *keys: str) -> DataFrame:
    """Pieces that overlap or lie at most the gap apart become one."""
    timeline = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.timestamp_diff("MICROSECOND", reached, F.col("start")) > gap_minutes * 60_000_000
    numbered = pieces.withColumn("apart", apart.cast("int")).withColumn("session", F.coalesce(F.sum("apart").over(timeline.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    return numbered.groupBy(*keys, "session").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
