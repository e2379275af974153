"""Monetization reports: per-arm and per-segment revenue, ARPU, conversion and ARPPU.

All of them start from one row per user with its total revenue
(``users.with_revenue``), so payments are aggregated per user before they
meet the user table, and each report is one more grouping over that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import count_ratio_half_up, money_ratio_half_up, ratio, week_start
from pulsekit.operators.users import REVENUE_TYPE, distinct_users, with_revenue

SEGMENT_KEYS = ("channel", "platform")


def _monetization():
    return [
        F.count("*").alias("users"),
        F.count_if("is_buyer").alias("buyers"),
        F.sum("revenue").cast("double").alias("revenue"),
    ]


def monetization_by(users_with_revenue: DataFrame, by: Sequence[str]) -> DataFrame:
    """Users, buyers and revenue (double) per group; input holds one row per user."""
    return users_with_revenue.groupBy(*by).agg(*_monetization())


def group_metrics(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Users, buyers, revenue, ARPU, conversion and ARPPU per non-null experiment arm.

    ``arpu`` averages over all users of the arm, zeros included; ``arppu`` is
    null for an arm without buyers. Nothing is rounded.
    """
    return group_metrics_of(with_revenue(distinct_users(app_users), payments))


def group_metrics_of(users_with_revenue: DataFrame) -> DataFrame:
    """``group_metrics`` over users that already carry ``revenue`` and ``is_buyer``."""
    users = users_with_revenue.where(F.col("ab_group").isNotNull())
    return (
        monetization_by(users, ["ab_group"])
        .select(
            "ab_group",
            "users",
            "buyers",
            "revenue",
            ratio("revenue", "users").alias("arpu"),
            ratio("buyers", "users").alias("conversion_rate"),
            ratio("revenue", "buyers").alias("arppu"),
        )
    )


def segment_metrics(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Monetization per (channel, platform), highest revenue first, unrounded.

    Users with a null channel or platform are left out. Ties in revenue are
    broken by the segment keys so the order is deterministic.
    """
    return segment_metrics_of(with_revenue(distinct_users(app_users), payments))


def segment_metrics_of(users_with_revenue: DataFrame) -> DataFrame:
    """``segment_metrics`` over users that already carry ``revenue`` and ``is_buyer``."""
    users = users_with_revenue.where(F.col("channel").isNotNull() & F.col("platform").isNotNull())
    return (
        monetization_by(users, SEGMENT_KEYS)
        .select(
            *SEGMENT_KEYS,
            "users",
            "buyers",
            "revenue",
            ratio("buyers", "users").alias("conversion_rate"),
            ratio("revenue", "users").alias("arpu"),
        )
        .orderBy(F.desc("revenue"), *SEGMENT_KEYS)
    )


def segment_metrics_rounded(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """The segment report in its SQL form: null segments kept as groups, rates rounded.

    Conversion is rounded half-up to 4 places and ARPU to 2.
    """
    users = with_revenue(distinct_users(app_users), payments)
    return (
        users.groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_buyer").alias("buyers"),
            F.sum("revenue").alias("exact_revenue"),
        )
        .select(
            *SEGMENT_KEYS,
            "users",
            "buyers",
            F.col("exact_revenue").cast("double").alias("revenue"),
            count_ratio_half_up("buyers", "users", 4).alias("conversion_rate"),
            money_ratio_half_up("exact_revenue", "users", 2).alias("arpu"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("channel"), F.asc_nulls_last("platform"))
    )


def top_segments(segments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue segments with ``rank`` and a ``channel / platform`` label.

    The limit is a top-k, planned as ``TakeOrderedAndProject``; the rank
    window then runs over at most ``k`` rows.
    """
    order = [F.desc("revenue"), F.asc("channel"), F.asc("platform")]
    top = segments.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.concat(F.col("channel"), F.lit(" / "), F.col("platform")).alias("segment"),
        *segments.columns,
    )


def segment_metrics_by_arm(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Arm-level monetization inside each (channel, platform) segment; all three keys non-null."""
    keys = [*SEGMENT_KEYS, "ab_group"]
    users = distinct_users(app_users).where(
        F.col("channel").isNotNull() & F.col("platform").isNotNull() & F.col("ab_group").isNotNull()
    )
    return (
        monetization_by(with_revenue(users, payments), keys)
        .select(
            *keys,
            "users",
            "buyers",
            "revenue",
            ratio("revenue", "users").alias("arpu"),
            ratio("buyers", "users").alias("conversion_rate"),
            ratio("revenue", "buyers").alias("arppu"),
        )
    )


def arpu_by_cohort_and_arm(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Users, buyers, revenue, ARPU and conversion per signup week and arm."""
    users = (
        distinct_users(app_users)
        .where(F.col("signup_date").isNotNull() & F.col("ab_group").isNotNull())
        .withColumn("cohort_week", week_start("signup_date"))
    )
    return (
        monetization_by(with_revenue(users, payments), ["cohort_week", "ab_group"])
        .select(
            "cohort_week",
            "ab_group",
            "users",
            "buyers",
            "revenue",
            ratio("revenue", "users").alias("arpu"),
            ratio("buyers", "users").alias("conversion_rate"),
        )
    )


def _charges_per_user(payments: DataFrame, charges_only: bool) -> DataFrame:
    """Distinct ``transaction_id`` per user (stored copies of a payment count once)."""
    rows = payments.where(F.col("amount") > 0) if charges_only else payments
    return (
        rows.select("user_id", "transaction_id")
        .groupBy("user_id")
        .agg(F.count_distinct("transaction_id").alias("n_payments"))
    )


def repeat_purchase_rate(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of paying users (a charge above 0) who were charged at least twice, per arm."""
    users = distinct_users(app_users).where(F.col("ab_group").isNotNull()).select("user_id", "ab_group")
    counted = users.join(_charges_per_user(payments, charges_only=True), "user_id", "left")
    return (
        counted.groupBy("ab_group")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("n_payments") >= 1).alias("payers"),
            F.count_if(F.col("n_payments") >= 2).alias("repeaters"),
        )
        .withColumn("repeat_rate", ratio("repeaters", "payers"))
    )


def payment_count_distribution(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """How many users of each arm made 0, 1, 2, ... distinct payments of any amount."""
    users = distinct_users(app_users).where(F.col("ab_group").isNotNull()).select("user_id", "ab_group")
    counted = users.join(_charges_per_user(payments, charges_only=False), "user_id", "left")
    return (
        counted.groupBy("ab_group", F.coalesce(F.col("n_payments"), F.lit(0)).cast("long").alias("payments_per_user"))
        .agg(F.count("*").alias("users"))
    )


def revenue_by_product_type(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows, payers and exact revenue per arm and product type.

    Payments are first reduced to one row per (user, product type), so the
    join with users moves pre-aggregated rows and payers need no distinct count.
    """
    per_user = (
        payments.where(F.col("amount").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "product_type")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    users = distinct_users(app_users).where(F.col("ab_group").isNotNull()).select("user_id", "ab_group")
    return (
        per_user.join(users, "user_id")
        .groupBy("ab_group", "product_type")
        .agg(
            F.sum("rows").alias("payment_rows"),
            F.count("*").alias("payers"),
            F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Gross, refunded and net money per payment day, with a running net total.

    The running total is a window over the daily rows, one per calendar day,
    so it stays small however many payments there are.
    """
    zero = F.lit(0).cast(REVENUE_TYPE)
    amount = F.col("amount")
    daily = (
        payments.where(F.col("payment_date").isNotNull() & amount.isNotNull())
        .groupBy("payment_date")
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast(REVENUE_TYPE).alias("gross"),
            F.coalesce(-F.sum(F.when(amount < 0, amount)), zero).cast(REVENUE_TYPE).alias("refunds"),
            F.count_distinct(F.when(amount > 0, F.col("user_id"))).alias("payers"),
        )
        .withColumn("net", (F.col("gross") - F.col("refunds")).cast(REVENUE_TYPE))
    )
    running = Window.orderBy("payment_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "payment_date",
        "gross",
        "refunds",
        "net",
        "payers",
        F.sum("net").over(running).cast(REVENUE_TYPE).alias("cumulative_net"),
    )


def refund_summary(payments: DataFrame) -> DataFrame:
    """Charges, refunds and free rows per product type (as stored, null a group)."""
    amount = F.col("amount")
    zero = F.lit(0).cast(REVENUE_TYPE)
    return (
        payments.where(amount.isNotNull())
        .groupBy("product_type")
        .agg(
            F.count_if(amount > 0).alias("charges"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast(REVENUE_TYPE).alias("charge_amount"),
            F.count_if(amount < 0).alias("refunds"),
            F.coalesce(-F.sum(F.when(amount < 0, amount)), zero).cast(REVENUE_TYPE).alias("refund_amount"),
            F.count_if(amount == 0).alias("free_rows"),
        )
        .withColumn("refund_ratio", ratio("refund_amount", "charge_amount"))
    )


def monthly_revenue_movements(payments: DataFrame) -> DataFrame:
    """Each month's revenue explained by new, returning, growing, shrinking and lost payers.

    A user's revenue in a month is the sum of their payments, or 0 if refunds
    exceed charges. Every calendar month between the first and the last
    payment has a row.
    """
    money = payments.where(F.col("payment_date").isNotNull() & F.col("amount").isNotNull())
    monthly = money.groupBy("user_id", F.trunc("payment_date", "month").alias("month")).agg(F.sum("amount").alias("r")).where("r > 0")
    history = Window.partitionBy("user_id").orderBy("month")
    paid = monthly.select(
        "month",
        "r",
        F.lag("month").over(history).alias("last_month"),
        F.lag("r").over(history).alias("last_r"),
        F.lead("month").over(history).alias("next_month"),
    )
    following = F.add_months("month", 1)
    stayed = F.add_months("last_month", 1) == F.col("month")
    change = F.col("r") - F.col("last_r")
    moved = {
        "new_revenue": F.when(F.col("last_month").isNull(), F.col("r")),
        "returning_revenue": F.when(~stayed, F.col("r")),
        "expansion": F.when(stayed & (change > 0), change),
        "contraction": F.when(stayed & (change < 0), -change),
    }
    now = paid.groupBy("month").agg(F.count("*").alias("payers"), F.sum("r").alias("revenue"), *[F.sum(c).alias(name) for name, c in moved.items()])
    left = paid.where(F.col("next_month").isNull() | (F.col("next_month") != following))
    lost = left.groupBy(following.alias("month")).agg(F.sum("r").alias("lost_revenue"))
    span = money.agg(F.trunc(F.min("payment_date"), "month").alias("first"), F.trunc(F.max("payment_date"), "month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    sums = [F.coalesce(c, F.lit(0)).cast(REVENUE_TYPE).alias(c) for c in ("revenue", *moved, "lost_revenue")]
    return months.join(now, "month", "left").join(lost, "month", "left").select("month", F.coalesce("payers", F.lit(0)).cast("long").alias("payers"), *sums)
