"""The user dimension and per-user revenue, the base of every monetization report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.schemas import ARMS

REVENUE_TYPE = "decimal(28,2)"


def distinct_users(app_users: DataFrame) -> DataFrame:
    """One row per ``user_id``; rows that share an id are exported copies of one user.

    Deduplicating on the key alone (not on every column) hash-partitions the
    result by ``user_id``, so the joins with per-user facts that follow reuse
    that partitioning instead of shuffling the users again.
    """
    return app_users.dropDuplicates(["user_id"])


def beside_facts(users: DataFrame) -> DataFrame:
    """``users`` for a join with events, in which both sides are sorted.

    Compressed files make millions of users look small enough to broadcast,
    but no driver should have to hold them all.
    """
    return users.hint("merge")


def experiment_users(app_users: DataFrame, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Distinct users whose ``ab_group`` is exactly one of the two arms (case and spaces matter)."""
    return distinct_users(app_users.where(F.col("ab_group").isin(*arms)))


def revenue_per_user(payments: DataFrame) -> DataFrame:
    """``user_id, revenue``: the sum of non-null amounts over every stored payments row.

    Refunds are negative rows and reduce the sum. The partial aggregate runs
    before the shuffle, so a user with a huge number of rows (a test account)
    reaches the reducer as one row per map task.
    """
    return (
        payments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"))
    )


def with_revenue(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Adds ``revenue`` (0 without payments) and ``is_buyer`` (revenue above 0) to users.

    Payments of unknown users drop out in the left join.
    """
    zero = F.lit(0).cast(REVENUE_TYPE)
    return (
        users.join(revenue_per_user(payments), "user_id", "left")
        .withColumn("revenue", F.coalesce(F.col("revenue"), zero))
        .withColumn("is_buyer", F.col("revenue") > zero)
    )


def user_revenue(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Every distinct user with its seven columns, total ``revenue`` and ``is_buyer``.

    A fully refunded user, or one with only free or null charges, is not a buyer.
    """
    return with_revenue(distinct_users(app_users), payments).select(
        *app_users.columns, "revenue", "is_buyer"
    )
