"""Building blocks of the reports, each usable on its own: projections, filters, joins and aggregates.

They are the relational steps the reports are composed of, exposed as small
queries over the raw tables, so a step can be inspected or reused without
running a whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.retention import cohort_users
from pulsekit.operators.users import beside_facts, distinct_users, with_revenue
from pulsekit.schemas import ACTIVE_EVENTS, CONTROL, FUNNEL_STAGES


def revenue_rows(payments: DataFrame) -> DataFrame:
    """Payments reduced to the columns revenue needs, ``amount`` renamed ``revenue``."""
    return payments.select("user_id", "payment_date", F.col("amount").alias("revenue"))


def buyer_flags(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Per user: arm, total revenue, ``is_buyer`` (revenue above 0) and its negation."""
    return with_revenue(distinct_users(app_users), payments).select(
        "user_id", "ab_group", "revenue", "is_buyer", (~F.col("is_buyer")).alias("is_non_buyer")
    )


def arm_users(app_users: DataFrame, arm: str = CONTROL) -> DataFrame:
    """Distinct users of one arm, matched exactly as stored."""
    return distinct_users(app_users.where(F.col("ab_group") == F.lit(arm)))


def activity_events(app_events: DataFrame) -> DataFrame:
    """Event rows whose name is one of the activity events (pushed into the scan)."""
    return app_events.where(F.col("event_name").isin(*ACTIVE_EVENTS))


def users_with_events(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Every distinct user with each of their events; users without events once, with null event columns.

    Written as an inner join plus the users without events rather than a
    left outer join: adaptive execution can split a hot key on either side of
    an inner join, but not on the inner side of an outer join, and one user
    may hold a large share of all events.
    """
    users = app_users.distinct()
    events = app_events.where(F.col("user_id").isNotNull())
    matched = users.join(events, "user_id")
    with_events = events.select("user_id").distinct()
    idle = users.join(with_events, "user_id", "left_anti")
    return matched.unionByName(idle, allowMissingColumns=True)


def user_event_counts(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Each distinct user with the number of their event rows (0 without events)."""
    counts = app_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("events"))
    return (
        distinct_users(app_users)
        .select("user_id", "ab_group")
        .join(counts, "user_id", "left")
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("long"))
    )


def events_with_signup_date(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Every event row with its user's signup date (null for null or unknown users)."""
    users = beside_facts(app_users.select("user_id", "signup_date").distinct())
    return app_events.join(users, "user_id", "left").select(*app_events.columns, "signup_date")


def users_with_cohort_size(app_users: DataFrame) -> DataFrame:
    """Each user with a signup date, its cohort week and that cohort's size, looked up by week."""
    users = cohort_users(app_users)
    sizes = users.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return users.join(sizes, "cohort_week", "left").select("user_id", "cohort_week", "cohort_size")


def arm_means(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Per non-null arm: mean revenue per user (zeros included) and mean of the buyer flag."""
    users = with_revenue(distinct_users(app_users).where(F.col("ab_group").isNotNull()), payments)
    return users.groupBy("ab_group").agg(
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("is_buyer").cast("int")).alias("mean_is_buyer"),
    )


def payment_rows_per_user(payments: DataFrame) -> DataFrame:
    """Stored payments rows per user, copies and refunds included."""
    return payments.groupBy("user_id").agg(F.count("*").alias("payment_rows"))


def users_per_event_name(app_events: DataFrame) -> DataFrame:
    """Exact distinct users per event name as stored (never an approximate count)."""
    return (
        app_events.where(F.col("user_id").isNotNull())
        .groupBy("event_name")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def stage_distinct_counts(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Per arm, distinct users and distinct users at each stage, in the filtered count-distinct form.

    Events are first reduced to distinct (user, name) pairs, so each filtered
    ``count(distinct)`` runs over at most five rows per user.
    """
    names = [name for name, _ in FUNNEL_STAGES]
    pairs = (
        app_events.where(F.col("event_name").isin(*names) & F.col("user_id").isNotNull())
        .select("user_id", "event_name")
        .distinct()
    )
    users = distinct_users(app_users).select("user_id", "ab_group")
    joined = users.join(pairs, "user_id", "left")
    return joined.groupBy("ab_group").agg(
        F.count_distinct("user_id").alias("users"),
        *[
            F.count_distinct(F.when(F.col("event_name") == name, F.col("user_id"))).alias(column)
            for name, column in FUNNEL_STAGES
        ],
    )


def buyers_by_arm(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Per arm as stored (null a group): users and users whose revenue is above 0."""
    users = with_revenue(distinct_users(app_users), payments)
    return users.groupBy("ab_group").agg(F.count("*").alias("users"), F.count_if("is_buyer").alias("buyers"))


def first_users(app_users: DataFrame, n: int = 5) -> DataFrame:
    """A preview: the ``n`` distinct users with the smallest ids."""
    return distinct_users(app_users).orderBy("user_id").limit(n)


def best_segment(segments: DataFrame) -> DataFrame:
    """The segment row with the highest revenue (ties broken by channel, then platform)."""
    return segments.orderBy(F.desc("revenue"), F.asc("channel"), F.asc("platform")).limit(1)


def event_stages(app_events: DataFrame) -> DataFrame:
    """Each event row's funnel stage column, null for events that are no stage (no ELSE branch)."""
    stage = None
    for name, column in FUNNEL_STAGES:
        cond = F.col("event_name") == F.lit(name)
        stage = F.when(cond, F.lit(column)) if stage is None else stage.when(cond, F.lit(column))
    return app_events.select("event_id", "user_id", "event_name", stage.alias("stage"))
