"""The two-arm experiment: contingency, chi-square and Mann-Whitney tests, uplift and the report.

Every test is a Spark job that reduces users to a handful of aggregate rows
and then evaluates a closed form on them; no sample is ever collected.

* Conversion is compared with Pearson's chi-square test with Yates'
  continuity correction on the 2x2 table of buyers and non-buyers.
* Revenue per user is compared with the two-sided Mann-Whitney U test with
  tie and continuity corrections (normal approximation). The ranks come
  from a histogram of distinct revenue values, so the mass of non-paying
  users at 0 is one row, and the running counts are computed per
  value bucket plus per-bucket offsets, never in one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import (
    SQRT2,
    chi2_one_df_p_value,
    clamp,
    erfc,
    even_split_chi2,
    ratio,
    relative_change,
    week_start,
    whole_weeks,
    yates_chi2,
)
from pulsekit.operators.funnel import stage_flags
from pulsekit.operators.users import REVENUE_TYPE, experiment_users, with_revenue
from pulsekit.schemas import CONTROL, FUNNEL_RATES, FUNNEL_STAGES, STUDY_END, STUDY_START, TEST

# Buckets per doubling of |revenue| used to spread the rank computation.
RANK_BUCKETS_PER_OCTAVE = 64


def experiment_revenue(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Users of the two arms with ``revenue`` and ``is_buyer``."""
    return with_revenue(experiment_users(app_users), payments)


def _is(arm: str) -> Column:
    return F.col("ab_group") == F.lit(arm)


def arm_summary(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: arm sizes, buyers and revenue (double) of control and test in one row.

    Computed from the revenue histogram, which already holds everything the
    experiment needs (sizes, buyers as revenue above 0, exact sums as value
    times count), so the tests of a report share one aggregation of users.
    """
    return summary_from_histogram(revenue_histogram(users, by), by)


def summary_from_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Arm sizes, buyers and exact revenue (as double) per group from a revenue histogram."""
    zero_money = F.lit(0).cast("decimal(38,2)")
    buyer = F.col("revenue") > 0
    return histogram.groupBy(*by).agg(
        F.coalesce(F.sum("control_count"), F.lit(0)).cast("long").alias("control_users"),
        F.coalesce(F.sum("test_count"), F.lit(0)).cast("long").alias("test_users"),
        F.coalesce(F.sum(F.when(buyer, F.col("control_count"))), F.lit(0)).cast("long").alias("control_buyers"),
        F.coalesce(F.sum(F.when(buyer, F.col("test_count"))), F.lit(0)).cast("long").alias("test_buyers"),
        F.coalesce(F.sum(F.col("revenue") * F.col("control_count")), zero_money).cast("double").alias("control_revenue"),
        F.coalesce(F.sum(F.col("revenue") * F.col("test_count")), zero_money).cast("double").alias("test_revenue"),
    )


def conversion_contingency(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Buyers and non-buyers of control and test: always exactly two rows."""
    s = arm_summary(experiment_revenue(app_users, payments))
    return s.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(CONTROL).alias("ab_group"),
                    F.col("control_buyers").alias("buyers"),
                    (F.col("control_users") - F.col("control_buyers")).alias("non_buyers"),
                ),
                F.struct(
                    F.lit(TEST).alias("ab_group"),
                    F.col("test_buyers").alias("buyers"),
                    (F.col("test_users") - F.col("test_buyers")).alias("non_buyers"),
                ),
            )
        )
    )


def _chi2_columns(summary: DataFrame) -> tuple[Column, Column]:
    a, c = F.col("control_buyers"), F.col("test_buyers")
    b = F.col("control_users") - a
    d = F.col("test_users") - c
    statistic = yates_chi2(a, b, c, d)
    return statistic, chi2_one_df_p_value(statistic)


def chi_square_from_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    statistic, p_value = _chi2_columns(summary)
    return summary.select(*by, statistic.alias("statistic"), p_value.alias("p_value"))


def chi_square_test(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Chi-square test with Yates' correction of buyer conversion between the arms.

    One row; both values are null when a row or column margin of the 2x2 table is 0.
    """
    return chi_square_from_summary(arm_summary(experiment_revenue(app_users, payments)))


def _uplift_rows(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    conv_c = ratio("control_buyers", "control_users")
    conv_t = ratio("test_buyers", "test_users")
    arpu_c = ratio("control_revenue", "control_users")
    arpu_t = ratio("test_revenue", "test_users")
    rows = F.array(
        F.struct(F.lit("purchase_conversion").alias("metric"), conv_c.alias("control"), conv_t.alias("test_value")),
        F.struct(F.lit("arpu").alias("metric"), arpu_c.alias("control"), arpu_t.alias("test_value")),
    )
    return summary.select(*by, F.inline(rows)).withColumn(
        "relative_uplift", relative_change("test_value", "control")
    )


def relative_uplift(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Arm means and ``test / control - 1`` for conversion and ARPU (zeros included)."""
    return _uplift_rows(arm_summary(experiment_revenue(app_users, payments)), ())


def rank_bucket(value: Column) -> Column:
    """A coarse, order-preserving bucket of a money value (log scale, symmetric in sign).

    ``v1 < v2`` implies ``bucket(v1) <= bucket(v2)``, which is all the rank
    computation needs; the bucket only spreads the work across tasks.
    """
    v = value.cast("double")
    level = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(RANK_BUCKETS_PER_OCTAVE))
    return F.when(v < 0, -level).otherwise(level).cast("long")


def revenue_histogram(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct revenue: how many control and test users have it."""
    return users.groupBy(*by, "revenue").agg(
        F.count_if(_is(CONTROL)).alias("control_count"),
        F.count_if(_is(TEST)).alias("test_count"),
    )


def pooled_ranks(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``control_below`` and ``test_below``: pooled counts strictly below each value.

    Running counts are taken inside each value bucket; each bucket then adds
    the totals of all lower buckets of its group, a table of at most a few
    thousand rows per group.
    """
    hist = histogram.withColumn("bucket", rank_bucket(F.col("revenue")))
    inside = Window.partitionBy(*by, "bucket").orderBy("revenue").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("control_in", F.coalesce(F.sum("control_count").over(inside), F.lit(0))).withColumn(
        "test_in", F.coalesce(F.sum("test_count").over(inside), F.lit(0))
    )
    totals = hist.groupBy(*by, "bucket").agg(
        F.sum("control_count").alias("bucket_control"), F.sum("test_count").alias("bucket_test")
    )
    lower = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bucket_control").over(lower), F.lit(0)).alias("control_offset"),
        F.coalesce(F.sum("bucket_test").over(lower), F.lit(0)).alias("test_offset"),
    )
    if not by:
        # One group: the offsets table has one row per bucket, bounded by the bucket scheme.
        offsets = F.broadcast(offsets)
    return (
        hist.join(offsets, [*by, "bucket"])
        .withColumn("control_below", F.col("control_in") + F.col("control_offset"))
        .withColumn("test_below", F.col("test_in") + F.col("test_offset"))
        .drop("control_in", "test_in", "control_offset", "test_offset", "bucket")
    )


def pooled_midranks(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Tie-averaged rank of every distinct revenue value in the pooled control and test sample.

    ``rank = (values below) + (ties + 1) / 2``, ranks starting at 1.
    """
    ranked = pooled_ranks(revenue_histogram(experiment_revenue(app_users, payments)))
    ties = F.col("control_count") + F.col("test_count")
    below = F.col("control_below") + F.col("test_below")
    return ranked.select(
        F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
        "control_count",
        "test_count",
        (below.cast("double") + (ties.cast("double") + F.lit(1.0)) / F.lit(2.0)).alias("rank"),
    )


def mann_whitney_from_users(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney U (control's statistic), z and two-sided p-value per group."""
    return mann_whitney_from_histogram(revenue_histogram(users, by), by)


def mann_whitney_from_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney U (control's statistic), z and two-sided p-value per group of a revenue histogram.

    U counts pairs with the control value above the test value, ties as one
    half. The variance carries the tie correction and z the 0.5 continuity
    correction; z and p are null when an arm is empty or the variance is 0.
    """
    ranked = pooled_ranks(histogram, by)
    x = F.col("control_count").cast("double")
    y = F.col("test_count").cast("double")
    t = x + y
    sums = ranked.groupBy(*by).agg(
        F.coalesce(F.sum(x * (F.col("test_below").cast("double") + y / F.lit(2.0))), F.lit(0.0)).alias("u"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("n1"),
        F.coalesce(F.sum(y), F.lit(0.0)).alias("n2"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("ties"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    n = n1 + n2
    variance = n1 * n2 / F.lit(12.0) * ((n + F.lit(1.0)) - F.try_divide(F.col("ties"), n * (n - F.lit(1.0))))
    sigma = F.when((n1 > 0) & (n2 > 0) & (variance > 0), F.sqrt(variance))
    z = (F.abs(F.col("u") - n1 * n2 / F.lit(2.0)) - F.lit(0.5)) / sigma
    return sums.select(
        *by,
        F.col("u").alias("statistic"),
        z.alias("z"),
    ).withColumn("p_value", F.when(F.col("z") < 0, F.lit(1.0)).otherwise(erfc(F.col("z") / F.lit(SQRT2))))


def mann_whitney_test(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Two-sided Mann-Whitney U test of per-user revenue, zeros included. One row."""
    return mann_whitney_from_users(experiment_revenue(app_users, payments))


def experiment_report(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group, the conversion row (chi-square) and the ARPU row (Mann-Whitney U).

    The ARPU row pairs an uplift in means with a rank test of the whole
    distributions; that is the report's design, not a test of the means.
    """
    histogram = revenue_histogram(users, by)
    summary = summary_from_histogram(histogram, by)
    uplift = _uplift_rows(summary, by)
    chi = chi_square_from_summary(summary, by).select(
        *by,
        F.lit("purchase_conversion").alias("metric"),
        "p_value",
        F.lit("chi_square").alias("statistical_test"),
    )
    mwu = mann_whitney_from_histogram(histogram, by).select(
        *by,
        F.lit("arpu").alias("metric"),
        "p_value",
        F.lit("mann_whitney_u").alias("statistical_test"),
    )
    tests = chi.unionByName(mwu)
    if not by:
        tests = F.broadcast(tests)
    return uplift.join(tests, [*by, "metric"], "left").select(
        *by, "metric", "control", "test_value", "relative_uplift", "p_value", "statistical_test"
    )


def ab_test_report(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Two rows: conversion with the chi-square p-value, ARPU with the Mann-Whitney p-value."""
    return experiment_report(experiment_revenue(app_users, payments))


def ab_test_report_of(users_with_revenue: DataFrame, arms: tuple[str, str] = (CONTROL, TEST)) -> DataFrame:
    """``ab_test_report`` over distinct users that already carry ``revenue`` and ``is_buyer``."""
    users = users_with_revenue.where(F.col("ab_group").isin(*arms))
    return experiment_report(users)


def ab_test_by_channel(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """The two-row experiment report computed inside each non-null acquisition channel.

    Every channel that has users gets both rows; statistics undefined in a
    channel (say, an empty arm) are null.
    """
    users = experiment_revenue(app_users, payments).where(F.col("channel").isNotNull())
    report = experiment_report(users, ["channel"])
    channels = (
        app_users.where(F.col("channel").isNotNull())
        .select("channel")
        .distinct()
        .select("channel", F.explode(F.array(F.lit("purchase_conversion"), F.lit("arpu"))).alias("metric"))
    )
    return (
        channels.join(report, ["channel", "metric"], "left")
        .withColumn("statistical_test", F.when(F.col("metric") == "arpu", "mann_whitney_u").otherwise("chi_square"))
        .select("channel", "metric", "control", "test_value", "relative_uplift", "p_value", "statistical_test")
    )


def sample_ratio_check(app_users: DataFrame) -> DataFrame:
    """Sample ratio mismatch: chi-square of the arm sizes against an even split, no correction."""
    users = experiment_users(app_users)
    counts = users.agg(
        F.count_if(_is(CONTROL)).alias("control_users"), F.count_if(_is(TEST)).alias("test_users")
    )
    statistic = even_split_chi2("control_users", "test_users")
    return counts.select(
        "control_users",
        "test_users",
        ratio("test_users", F.col("control_users") + F.col("test_users")).alias("test_share"),
        statistic.alias("statistic"),
        chi2_one_df_p_value(statistic).alias("p_value"),
    )


def arm_balance_by_segment(app_users: DataFrame) -> DataFrame:
    """Arm sizes per (channel, platform) and the chi-square p-value against an even split."""
    users = experiment_users(app_users).where(F.col("channel").isNotNull() & F.col("platform").isNotNull())
    counts = users.groupBy("channel", "platform").agg(
        F.count_if(_is(CONTROL)).alias("control_users"), F.count_if(_is(TEST)).alias("test_users")
    )
    return counts.select(
        "channel",
        "platform",
        "control_users",
        "test_users",
        ratio("test_users", F.col("control_users") + F.col("test_users")).alias("test_share"),
        chi2_one_df_p_value(even_split_chi2("control_users", "test_users")).alias("p_value"),
    )


def event_reach_tests(app_users: DataFrame, app_events: DataFrame, events) -> DataFrame:
    """For each (event name, label): share of each arm's users with such an event, and a Yates test.

    Users are the distinct users of the two arms; a user reaches a label when
    any of their events has that exact name, at any time.
    """
    users = experiment_users(app_users).select("user_id", "ab_group")
    flagged = users.join(stage_flags(app_events, events), "user_id", "left")
    labels = [label for _, label in events]
    aggs = [F.count_if(_is(CONTROL)).alias("control_users"), F.count_if(_is(TEST)).alias("test_users")]
    for label in labels:
        reached = F.coalesce(F.col(label), F.lit(False))
        aggs += [
            F.count_if(_is(CONTROL) & reached).alias(f"{label}__control"),
            F.count_if(_is(TEST) & reached).alias(f"{label}__test"),
        ]
    summary = flagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("stage"), F.col(f"{label}__control").alias("a"), F.col(f"{label}__test").alias("c"))
            for label in labels
        ]
    )
    long = summary.select("control_users", "test_users", F.inline(rows))
    b = F.col("control_users") - F.col("a")
    d = F.col("test_users") - F.col("c")
    statistic = yates_chi2("a", b, "c", d)
    return long.select(
        "stage",
        "control_users",
        "test_users",
        ratio("a", "control_users").alias("control_rate"),
        ratio("c", "test_users").alias("test_rate"),
        relative_change(ratio("c", "test_users"), ratio("a", "control_users")).alias("relative_uplift"),
        statistic.alias("statistic"),
        chi2_one_df_p_value(statistic).alias("p_value"),
    )


def funnel_stage_tests(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Each of the three later funnel stages compared between arms with a Yates chi-square test."""
    later = [(name, column) for name, column in FUNNEL_STAGES if column in {c for c, _ in FUNNEL_RATES}]
    return event_reach_tests(app_users, app_events, later)


# Health events a winning variant must not make more frequent, with their report labels.
GUARDRAIL_EVENTS = (("error", "error"), ("logout", "logout"), ("push_open", "push_open"))


def guardrail_metrics(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Share of each arm's users with an error, a logout or a push open, compared between arms.

    A conversion win that comes with more errors or logouts is visible here.
    Columns match ``funnel_stage_tests``, with the event name as ``stage``.
    """
    return event_reach_tests(app_users, app_events, GUARDRAIL_EVENTS).withColumnRenamed("stage", "metric")


def conversion_by_signup_weekday(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Buyer conversion of each arm by ISO weekday of signup (1 Monday .. 7 Sunday), with a Yates test.

    Shows whether the uplift depends on when users were acquired. Users need a
    signup date and an arm exactly control or test.
    """
    users = experiment_revenue(app_users, payments).where(F.col("signup_date").isNotNull())
    weekday = (F.dayofweek("signup_date") + F.lit(5)) % F.lit(7) + F.lit(1)
    summary = arm_summary(users.withColumn("signup_weekday", weekday.cast("int")), ["signup_weekday"])
    a, c = F.col("control_buyers"), F.col("test_buyers")
    statistic = yates_chi2(a, F.col("control_users") - a, c, F.col("test_users") - c)
    control_rate, test_rate = ratio(a, "control_users"), ratio(c, "test_users")
    return summary.select(
        "signup_weekday",
        "control_users",
        "test_users",
        "control_buyers",
        "test_buyers",
        control_rate.alias("control_conversion"),
        test_rate.alias("test_conversion"),
        relative_change(test_rate, control_rate).alias("relative_uplift"),
        chi2_one_df_p_value(statistic).alias("p_value"),
    )


def sequential_ab_monitoring(
    app_users: DataFrame, payments: DataFrame, start: str = STUDY_START, end: str = STUDY_END
) -> DataFrame:
    """Day-by-day cumulative conversion test, as the experiment looked on each day.

    On day D the sample is the users who signed up on or before D; a user is a
    buyer when their payments dated on or before D sum above 0. Rather than
    re-scoring every user on every day, each user emits change events: +1 user
    on the signup day, and +1/-1 buyer whenever the sign of their running
    revenue flips (moved to the signup day when it flips before it). A running
    sum of those deltas over the calendar gives each day's 2x2 table.
    """
    users = experiment_users(app_users).where(F.col("signup_date").isNotNull()).select(
        "user_id", "ab_group", "signup_date"
    )
    daily = (
        payments.where(F.col("payment_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id", "payment_date")
        .agg(F.sum("amount").alias("amount"))
    )
    per_user = Window.partitionBy("user_id").orderBy("payment_date")
    flips = (
        daily.join(users, "user_id")
        .withColumn("buyer_after", F.sum("amount").over(per_user.rowsBetween(Window.unboundedPreceding, 0)) > 0)
        .withColumn("buyer_before", F.coalesce(F.lag("buyer_after").over(per_user), F.lit(False)))
        .where(F.col("buyer_after") != F.col("buyer_before"))
        .select(
            "ab_group",
            F.greatest(F.col("payment_date"), F.col("signup_date")).alias("day"),
            F.lit(0).alias("d_users"),
            F.when(F.col("buyer_after"), F.lit(1)).otherwise(F.lit(-1)).alias("d_buyers"),
        )
    )
    joins = users.select("ab_group", F.col("signup_date").alias("day"), F.lit(1).alias("d_users"), F.lit(0).alias("d_buyers"))
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    deltas = (
        joins.unionByName(flips)
        .where(F.col("day") <= last)
        .withColumn("day", F.greatest(F.col("day"), first))
        .groupBy("day")
        .agg(
            F.sum(F.when(_is(CONTROL), F.col("d_users"))).alias("dc_users"),
            F.sum(F.when(_is(TEST), F.col("d_users"))).alias("dt_users"),
            F.sum(F.when(_is(CONTROL), F.col("d_buyers"))).alias("dc_buyers"),
            F.sum(F.when(_is(TEST), F.col("d_buyers"))).alias("dt_buyers"),
        )
    )
    calendar = (
        deltas.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last)).alias("day"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = calendar.join(deltas, "day", "left").select(
        F.col("day").alias("as_of_date"),
        *[
            F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(running), F.lit(0)).cast("long").alias(c[1:])
            for c in ("dc_users", "dt_users", "dc_buyers", "dt_buyers")
        ],
    )
    a, c = F.col("c_buyers"), F.col("t_buyers")
    b = F.col("c_users") - a
    d = F.col("t_users") - c
    return cumulative.select(
        "as_of_date",
        F.col("c_users").alias("control_users"),
        F.col("t_users").alias("test_users"),
        ratio(a, "c_users").alias("control_conversion"),
        ratio(c, "t_users").alias("test_conversion"),
        chi2_one_df_p_value(yates_chi2(a, b, c, d)).alias("p_value"),
    )


def uplift_by_weeks_since_signup(app_users: DataFrame, payments: DataFrame, last_week: int = 5) -> DataFrame:
    """Buyer conversion of both arms in each week since signup, to see whether the effect fades.

    Weeks start on Monday; payments before the signup week count in week 0,
    those after ``last_week`` in it. Every week has a row.
    """
    users = experiment_users(app_users).where(F.col("signup_date").isNotNull()).select("user_id", "ab_group", week_start("signup_date").alias("cohort_week"))
    paid = (
        payments.where(F.col("payment_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id", week_start("payment_date").alias("week"))
        .agg(F.sum("amount").alias("amount"))
    )
    week_number = clamp(whole_weeks("week", "cohort_week"), 0, last_week)
    buyers = (
        users.join(paid, "user_id")
        .groupBy("user_id", "ab_group", week_number.alias("week_number"))
        .agg(F.sum("amount").alias("amount"))
        .where("amount > 0")
        .groupBy("week_number")
        .agg(F.count_if(_is(CONTROL)).alias("control_buyers"), F.count_if(_is(TEST)).alias("test_buyers"))
    )
    sizes = users.agg(F.count_if(_is(CONTROL)).alias("control_users"), F.count_if(_is(TEST)).alias("test_users"))
    weeks = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(last_week))).alias("week_number"))
    summary = weeks.join(buyers, "week_number", "left").fillna(0, ["control_buyers", "test_buyers"])
    control, test = ratio("control_buyers", "control_users"), ratio("test_buyers", "test_users")
    return summary.select(
        "week_number",
        "control_buyers",
        "test_buyers",
        control.alias("control_conversion"),
        test.alias("test_conversion"),
        relative_change(test, control).alias("relative_uplift"),
        _chi2_columns(summary)[1].alias("p_value"),
    )


def cuped_arpu_test(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """ARPU of the arms compared plainly and with first-week activity regressed out.

    Activity is the number of days with an ``app_open`` in the seven days from
    signup. Means, variances and covariances of both arms come from a single
    aggregation; the interval is the normal 95% one.
    """
    users = experiment_revenue(app_users.where(F.col("signup_date").isNotNull()), payments)
    opened = app_events.where((F.col("event_name") == "app_open") & F.col("user_id").isNotNull())
    days = opened.select("user_id", F.to_date("event_time").alias("day")).distinct()
    active = (
        days.join(users.select("user_id", "signup_date"), "user_id")
        .where(F.datediff("day", "signup_date").between(0, 6))
        .groupBy("user_id")
        .agg(F.count("*").alias("x"))
    )
    x, y = F.col("x"), F.col("y")
    facts = users.join(active, "user_id", "left").select("ab_group", F.coalesce("x", F.lit(0)).cast("double").alias("x"), F.col("revenue").cast("double").alias("y"))
    moments = [F.avg("x").alias("mean_x"), F.coalesce(F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")), F.lit(0.0)).alias("theta")]
    for arm in (CONTROL, TEST):
        own_x, own_y = F.when(_is(arm), x), F.when(_is(arm), y)
        moments += [
            F.count(own_y).alias(f"{arm}_n"),
            F.avg(own_x).alias(f"{arm}_x"),
            F.avg(own_y).alias(f"{arm}_y"),
            F.var_samp(own_x).alias(f"{arm}_xx"),
            F.var_samp(own_y).alias(f"{arm}_yy"),
            F.covar_samp(own_x, own_y).alias(f"{arm}_xy"),
        ]
    methods = F.array(F.struct(F.lit("unadjusted").alias("method"), F.lit(0.0).alias("t")), F.struct(F.lit("cuped").alias("method"), F.col("theta").alias("t")))
    rows = facts.agg(*moments).select("*", F.inline(methods))
    t = F.col("t")

    def mean(arm: str) -> Column:
        return F.col(f"{arm}_y") - t * (F.col(f"{arm}_x") - F.col("mean_x"))

    def error(arm: str) -> Column:
        variance = F.col(f"{arm}_yy") - 2 * t * F.col(f"{arm}_xy") + t * t * F.col(f"{arm}_xx")
        return F.when(variance.isNotNull(), F.greatest(variance, F.lit(0.0))) / F.col(f"{arm}_n")

    compared = rows.select("method", mean(CONTROL).alias("control"), mean(TEST).alias("test_value"), F.sqrt(error(CONTROL) + error(TEST)).alias("standard_error"))
    difference, width = F.col("difference"), F.lit(1.959964) * F.col("standard_error")
    return compared.withColumn("difference", F.col("test_value") - F.col("control")).select(
        "method",
        "control",
        "test_value",
        "difference",
        "standard_error",
        (difference - width).alias("ci_low"),
        (difference + width).alias("ci_high"),
        erfc(F.try_divide(F.abs(difference), F.col("standard_error") * F.lit(SQRT2))).alias("p_value"),
    )
