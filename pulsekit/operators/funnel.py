"""Conversion funnels: how many users of a group ever reached each product stage.

Stages are unordered: a user counts at a stage when any of their events has
that name, at any time. ``ordered_funnel`` is the strict, sequential variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.columns import count_ratio_half_up, hour_start, week_start
from pulsekit.operators.users import distinct_users
from pulsekit.schemas import FUNNEL_RATES, FUNNEL_STAGES

STAGE_COLUMNS = tuple(column for _, column in FUNNEL_STAGES)


def stage_flags(app_events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """One row per user with a boolean per stage: did any event of that name occur?

    The name filter is pushed into the Parquet scan. Grouping by user with a
    partial aggregate collapses repeated and skewed rows before the shuffle;
    no ``count(distinct)`` is needed, so the plan has no ``Expand``.
    """
    names = [name for name, _ in stages]
    return (
        app_events.where(F.col("event_name").isin(*names) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*[F.bool_or(F.col("event_name") == name).alias(column) for name, column in stages])
    )


def funnel_counts(users: DataFrame, app_events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Users and stage counts per group of ``by`` columns, with the three stage rates.

    ``users`` must hold one row per ``user_id``. Group values are taken as
    stored, null included. Events of unknown users drop out in the left join.
    """
    return funnel_of(users, stage_flags(app_events), by)


def funnel_of(users: DataFrame, flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`funnel_counts` from stage flags that are already there, one row per user."""
    flagged = users.select("user_id", *by).join(flags, "user_id", "left")
    counts = flagged.groupBy(*by).agg(
        F.count("*").alias("users"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in STAGE_COLUMNS],
    )
    return counts.select(
        *by,
        "users",
        *STAGE_COLUMNS,
        *[count_ratio_half_up(c, "users", 4).alias(rate) for c, rate in FUNNEL_RATES],
    )


def funnel_by_group(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Distinct users reaching each of the five stages per experiment arm, with three rates.

    Each rate divides by all users of the arm (not by the previous stage) and
    is rounded half-up to 4 places. Every ``ab_group`` value is its own group.
    """
    return funnel_counts(distinct_users(app_users), app_events, ["ab_group"])


def funnel_by_segment(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """The stage funnel per arm, channel and platform (null is a value of its own)."""
    by = ["ab_group", "channel", "platform"]
    return funnel_counts(distinct_users(app_users), app_events, by)


def funnel_by_cohort_week(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """The stage funnel per arm and signup week (Monday), null weeks kept as a group."""
    users = distinct_users(app_users).withColumn("cohort_week", week_start("signup_date"))
    return funnel_counts(users, app_events, ["ab_group", "cohort_week"])


def funnel_stages_long(funnel: DataFrame) -> DataFrame:
    """A funnel report reshaped to ``ab_group, stage, stage_users``, five rows per arm."""
    return funnel.unpivot("ab_group", list(STAGE_COLUMNS), "stage", "stage_users")


# Stages of the strict funnel in order, with the column counting users who reach each.
ORDERED_STEPS = (
    ("visit", "step_visit"),
    ("signup", "step_signup"),
    ("onboarding_complete", "step_onboarding"),
    ("add_payment_method", "step_payment_method"),
    ("purchase", "step_purchase"),
)


def ordered_funnel(
    app_users: DataFrame, app_events: DataFrame, window_days: int = 7, steps=ORDERED_STEPS
) -> DataFrame:
    """Strict funnel: stages reached in order within ``window_days`` of the first visit.

    For each user, t1 is the earliest visit. Each later stage takes the
    earliest event of its name at or after the previous stage's time, and is
    reached only if that time is within the window from t1; a missed stage
    stops the user.

    Timelines are cut into hours. For each user and hour it is worked out when
    a user who enters the hour at any given stage would reach the next ones;
    following these times hour by hour gives the last stage reached. Events of
    one user are thus spread over many tasks, and only one row for each hour
    comes together.
    """
    names = [name for name, _ in steps]
    last = len(names)
    timed = app_events.where(
        F.col("event_name").isin(*names) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    number = F.array_position(F.array(*map(F.lit, names)), F.col("event_name")).cast("int")
    hours = timed.select("user_id", hour_start("event_time").alias("hour"), "event_time", number.alias("stage"))

    # Column a_b: when a user who enters the hour at stage a reaches stage b in it; stage 0 is before the first visit.
    hour = Window.partitionBy("user_id", "hour")
    for jump in range(1, last + 1):
        found = {}
        for a in range(last - jump + 1):
            reached = F.col("stage") == a + jump
            if jump > 1:
                reached &= F.col("event_time") >= F.col(f"{a}_{a + jump - 1}")
            found[f"{a}_{a + jump}"] = F.min(F.when(reached, F.col("event_time"))).over(hour)
        hours = hours.withColumns(found)
    times = F.array(*(F.array(*(F.col(f"{a}_{b}") for b in range(a + 1, last + 1))) for a in range(last)), F.array().cast("array<timestamp_ntz>"))
    moves = hours.groupBy("user_id", "hour").agg(F.first(times).alias("times"))

    def follow(state: Column, move: Column) -> Column:
        ahead = F.element_at(move["times"], state["stage"] + 1)
        visited = F.when(state["stage"] == 0, F.get(ahead, F.lit(0))).otherwise(state["visited"])
        in_time = F.filter(ahead, lambda t: t <= visited + F.expr(f"INTERVAL {int(window_days)} DAYS"))
        return F.struct((state["stage"] + F.size(in_time)).alias("stage"), visited.alias("visited"))

    start = F.struct(F.lit(0).alias("stage"), F.lit(None).cast("timestamp_ntz").alias("visited"))
    way = F.sort_array(F.collect_list(F.struct("hour", "times")))
    stages = moves.groupBy("user_id").agg(F.aggregate(way, start, follow)["stage"].alias("stage"))

    users = distinct_users(app_users).select("user_id", "ab_group").join(stages, "user_id", "left")
    counts = [F.count_if(F.coalesce(F.col("stage") >= i, F.lit(False))).alias(column) for i, (_, column) in enumerate(steps, start=1)]
    return users.groupBy("ab_group").agg(F.count("*").alias("users"), *counts)
