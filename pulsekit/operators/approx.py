"""Approximate versions of the activity and experiment reports, for very large logs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): fixed-size,
mergeable summaries that are exact in their small-cardinality list mode.
Daily sketches can be stored and unioned into weeks, so a dashboard never
rescans raw events. Quantiles use ``percentile_approx``, which returns a
value from the data within a known rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import ratio, week_start
from pulsekit.operators.funnel import STAGE_COLUMNS
from pulsekit.operators.users import distinct_users, with_revenue
from pulsekit.schemas import ACTIVE_EVENTS, CONTROL, FUNNEL_STAGES, TEST

# log2 of the HLL register count: 2^14 registers give a standard error of
# about 0.8%, so a 5% error is more than six standard errors away.
HLL_LG_K = 14


def daily_user_sketches(app_events: DataFrame, active_events: Sequence[str] = ACTIVE_EVENTS) -> DataFrame:
    """One HLL sketch of active users per event day: a compact, mergeable rollup."""
    return (
        app_events.where(
            F.col("event_name").isin(*active_events) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        )
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("users_sketch"))
    )


def approx_weekly_active_users(app_events: DataFrame) -> DataFrame:
    """Estimated distinct active users per Monday week, merged from daily sketches."""
    return (
        daily_user_sketches(app_events)
        .groupBy(week_start("day").alias("week_start"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("active_users"))
    )


def approx_funnel_by_group(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """The arm funnel with HLL estimates for users and every stage; rates unrounded.

    Stage events are pre-reduced to distinct (user, stage) pairs before the
    join with users, then each arm sketches the users seen at each stage.
    """
    names = [name for name, _ in FUNNEL_STAGES]
    users = distinct_users(app_users).select("user_id", "ab_group")
    pairs = (
        app_events.where(F.col("event_name").isin(*names) & F.col("user_id").isNotNull())
        .select("user_id", "event_name")
        .distinct()
        .join(users, "user_id")
    )
    sizes = app_users.groupBy("ab_group").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("users")
    )
    stages = pairs.groupBy("ab_group").agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("event_name") == n, F.col("user_id")), HLL_LG_K)).alias(c)
            for n, c in FUNNEL_STAGES
        ]
    )
    joined = sizes.join(stages, sizes["ab_group"].eqNullSafe(stages["ab_group"]), "left").select(
        sizes["ab_group"], "users", *[F.coalesce(stages[c], F.lit(0)).cast("long").alias(c) for c in STAGE_COLUMNS]
    )
    return joined.select(
        "ab_group",
        "users",
        *STAGE_COLUMNS,
        ratio("onboarded", "users").alias("onboarding_rate"),
        ratio("added_payment", "users").alias("payment_method_rate"),
        ratio("buyers", "users").alias("purchase_conversion"),
    )


def approx_revenue_quantiles(
    app_users: DataFrame, payments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per paying user, per arm.

    ``percentile_approx`` keeps a bounded summary per arm and answers with a
    payer's revenue whose rank is within ``1 / accuracy`` of the target.
    """
    users = with_revenue(distinct_users(app_users).where(F.col("ab_group").isNotNull()), payments)
    payers = users.where(F.col("is_buyer")).withColumn("revenue", F.col("revenue").cast("double"))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        payers.groupBy("ab_group")
        .agg(F.count("*").alias("payers"), q.alias("q"))
        .select("ab_group", "payers", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


# Cumulative Poisson(1) probabilities P(K <= k), used to draw bootstrap weights
# from a uniform number by inversion; the last is 1 in double precision.
_POISSON1_CDF = tuple(
    math.exp(-1.0) * sum(1.0 / math.factorial(j) for j in range(k + 1)) for k in range(20)
)


def _poisson1_weight(u):
    weight = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        weight = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(weight)
    return weight


def _uniform(seed: int, *parts) -> Column:
    """A deterministic uniform number in (0, 1) from a hash of ``seed`` and ``parts``."""
    h = F.abs(F.xxhash64(F.lit(seed), *parts)) % F.lit(1 << 52)
    return (h + F.lit(1.0)) / F.lit(float((1 << 52) + 1))


def bootstrap_arpu_uplift_interval(
    app_users: DataFrame, payments: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 7
) -> DataFrame:
    """Poisson-bootstrap confidence interval of the relative ARPU uplift (test over control).

    Each user gets an independent Poisson(1) weight per replicate, drawn from
    a hash of (seed, replicate, user), so resampling is deterministic. Each
    replicate is a weighted sum that every map task reduces to one row before
    the shuffle. Returns the point estimate, the percentile interval and the
    number of replicates.
    """
    users = with_revenue(distinct_users(app_users).where(F.col("ab_group").isin(CONTROL, TEST)), payments)
    base = users.select("user_id", "ab_group", F.col("revenue").cast("double").alias("revenue"))
    is_test, is_control = F.col("ab_group") == TEST, F.col("ab_group") == CONTROL
    point = base.groupBy().agg(
        F.try_divide(F.sum(F.when(is_test, F.col("revenue"))), F.count_if(is_test)).alias("t"),
        F.try_divide(F.sum(F.when(is_control, F.col("revenue"))), F.count_if(is_control)).alias("c"),
    )
    rep = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")

    weighted = (
        base.select("*", rep)
        .withColumn("w", _poisson1_weight(_uniform(seed, F.col("replicate"), F.col("user_id"))))
        .select("replicate", "ab_group", (F.col("w") * F.col("revenue")).alias("wrev"), F.col("w").cast("double"))
    )
    per_rep = weighted.groupBy("replicate").agg(
        F.sum(F.when(is_test, F.col("wrev"))).alias("t_rev"),
        F.sum(F.when(is_test, F.col("w"))).alias("t_n"),
        F.sum(F.when(is_control, F.col("wrev"))).alias("c_rev"),
        F.sum(F.when(is_control, F.col("w"))).alias("c_n"),
    )
    uplift = per_rep.select(
        (F.try_divide(F.col("t_rev"), F.col("t_n")) / F.try_divide(F.col("c_rev"), F.col("c_n")) - F.lit(1.0)).alias("u")
    )
    alpha = (1.0 - level) / 2.0
    bounds = uplift.agg(
        F.struct(
            F.percentile("u", [alpha, 1.0 - alpha]).alias("b"), F.count("u").alias("replicates")
        ).alias("bounds")
    )
    interval = bounds.scalar()
    return point.select(
        (F.col("t") / F.col("c") - F.lit(1.0)).alias("relative_uplift"),
        interval["b"][0].alias("lower"),
        interval["b"][1].alias("upper"),
        F.lit(level).alias("confidence_level"),
        interval["replicates"].alias("replicates"),
    )
