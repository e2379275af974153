"""Testing the experiment's tests: random splits of the users must rarely look like an effect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import SQRT2, chi2_one_df_p_value, erfc, yates_chi2
from pulsekit.operators.experiment import pooled_ranks
from pulsekit.operators.users import REVENUE_TYPE, distinct_users, with_revenue

_SUMS = ("a_users", "a_buyers", "a_cents", "a_ranks")


def aa_test_simulation(app_users: DataFrame, payments: DataFrame, splits: int = 1000, seed: int = 11) -> DataFrame:
    """Splits all users at random ``splits`` times, and tests half a against half b each time.

    Users with equal revenue are alike for both tests, so each split draws how
    many users of each distinct revenue fall into half a (a binomial number),
    which is as if every user was drawn alone. All splits share the pooled
    ranks, so one pass over the distinct revenues gives every rank sum. Numbers
    are drawn from ``seed`` and the revenue: the same tables give the same rows.
    """
    revenue = with_revenue(distinct_users(app_users).select("user_id"), payments)
    values = revenue.groupBy("revenue").agg(F.count("*").alias("control_count")).withColumn("test_count", F.lit(0).cast("bigint"))
    cents = lambda c: (F.col(c) * 100).cast("bigint")
    n = F.col("control_count")
    # Twice the tie-averaged rank, a whole number.
    ranked = pooled_ranks(values).select(cents("revenue").alias("cents"), n.alias("n"), (2 * F.col("control_below") + n + 1).alias("rank"))
    big = n.cast("decimal(12,0)")
    all_users = values.agg(
        F.struct(
            F.coalesce(F.sum(n), F.lit(0)).alias("users"),
            F.coalesce(F.sum(F.when(F.col("revenue") > 0, n)), F.lit(0)).alias("buyers"),
            F.coalesce(F.sum(cents("revenue") * n), F.lit(0)).alias("cents"),
            F.coalesce(F.sum(big * big * big - big), F.lit(0)).cast("double").alias("ties"),
        ).alias("total")
    ).scalar()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUMS), splits), np.int64)
        for batch in batches:
            for value, users, rank in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chosen = np.random.default_rng([seed, abs(value), int(value < 0)]).binomial(users, 0.5, splits)
                sums += np.array([1, int(value > 0), value, rank])[:, None] * chosen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, splits + 1)), *map(pa.array, sums)], ["split", *_SUMS])

    drawn = ranked.mapInArrow(draw, "split bigint, " + ", ".join(f"{c} bigint" for c in _SUMS))
    sums = drawn.groupBy("split").agg(*(F.sum(c).alias(c) for c in _SUMS))
    rows = app_users.sparkSession.range(1, splits + 1).select(F.col("id").alias("split")).join(sums, "split", "left").na.fill(0).withColumn("total", all_users)
    a, total = F.col("a_users"), F.col("total.users")
    b = total - a
    a_buyers, b_buyers = F.col("a_buyers"), F.col("total.buyers") - F.col("a_buyers")
    size = total.cast("double")
    variance = a.cast("double") * b / 12 * (size + 1 - F.try_divide(F.col("total.ties"), size * (size - 1)))
    distance = F.abs(F.col("a_ranks").cast("double") - a * (size + 1)) / 2
    z = (distance - 0.5) / F.when(variance > 0, F.sqrt(variance))
    money = lambda c: (c.cast("decimal(28,0)") / 100).cast(REVENUE_TYPE)
    return rows.select(
        F.col("split").cast("int").alias("split"),
        a.alias("a_users"),
        b.alias("b_users"),
        a_buyers.alias("a_buyers"),
        b_buyers.alias("b_buyers"),
        money(F.col("a_cents")).alias("a_revenue"),
        money(F.col("total.cents") - F.col("a_cents")).alias("b_revenue"),
        chi2_one_df_p_value(yates_chi2(a_buyers, a - a_buyers, b_buyers, b - b_buyers)).alias("conversion_p_value"),
        F.when(z < 0, F.lit(1.0)).otherwise(erfc(z / F.lit(SQRT2))).alias("revenue_p_value"),
    )
