"""What each user will have paid 90 days after signup, forecast after the first week.

Later charges are counted by a Poisson process whose rate differs between the
users of a segment like a gamma distribution. The value of a charge is gamma
distributed around each user's own mean, and these means differ likewise. Both
models are fitted by likelihood, from tables that group equal users, so what
reaches the driver depends on how varied the users are, not on how many.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.models.features import in_holdout
from pulsekit.operators.quality import canonical_label
from pulsekit.operators.users import distinct_users
from pulsekit.sources.storage import kept

FIRST_DAYS = 7
HORIZON_DAYS = 90

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def minimum(cost: Callable[[np.ndarray], float], start: Sequence[float]) -> np.ndarray:
    """The parameters of least ``cost`` near ``start``: steps along each axis and the last move, halved when none helps.

    Gains below a ten-millionth don't count: some costs fall forever, but ever more slowly.
    """
    best, step = np.array(start, float), 1.0
    least = cost(best)
    gain = 1e-7 * abs(least)
    while step > 1e-5:
        before = best
        for axis in range(len(best)):
            for sign in (step, -step):
                tried = best.copy()
                tried[axis] += sign
                value = cost(tried)
                if value < least - gain:
                    best, least = tried, value
                    break
        value = cost(2 * best - before)
        if value < least - gain:
            best, least = 2 * best - before, value
        if best is before:
            step /= 2
    return best


def fit_counts(counts: np.ndarray, days: np.ndarray, users: np.ndarray) -> tuple[float, float]:
    """Shape and scale (in days) of the gamma distributed rates: ``users[i]`` users made ``counts[i]`` charges in ``days[i]`` days.

    The expected number of charges in d days is ``shape / scale * d``.
    """
    values, at = np.unique(counts, return_inverse=True)
    if counts.sum() == 0:
        return 0.0, 1.0

    def cost(logs: np.ndarray) -> float:
        shape, scale = np.exp(np.clip(logs, -20, 20))
        ways = (_log_gamma(shape + values) - math.lgamma(shape))[at]
        return -float(users @ (ways + shape * np.log(scale / (scale + days)) + counts * np.log(1 / (scale + days))))

    mean = float(users @ counts) / max(float(users @ days), 1.0)
    shape, scale = np.exp(minimum(cost, [0.0, -math.log(mean)]))
    return float(shape), float(scale)


def fit_values(counts: np.ndarray, means: np.ndarray, users: np.ndarray) -> tuple[float, float, float]:
    """``p, q, scale`` of charge values: a user's values are gamma distributed with shape p, and 1 / their mean with shape q.

    ``users[i]`` users made ``counts[i]`` charges of ``means[i]`` on average.
    """
    different, at = np.unique(counts, return_inverse=True)

    def cost(logs: np.ndarray) -> float:
        p, q, scale = np.exp(np.clip(logs, -20, 20))
        q += 1  # else the mean value would be infinite
        ways = (_log_gamma(p * different + q) - _log_gamma(p * different))[at] - math.lgamma(q)
        return -float(users @ (ways + q * math.log(scale) + p * counts * np.log(counts * means) - (p * counts + q) * np.log(scale + counts * means)))

    p, q, scale = np.exp(minimum(cost, [1.0, 1.0, math.log(float(users @ means) / float(users.sum()))]))
    return float(p), float(q) + 1, float(scale)


def first_week(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Users with what they paid early and later, and the ``segment`` their first week puts them in.

    A transaction posted twice counts once. ``days`` is how long the payments
    table follows a user after the first week, up to the horizon.
    """
    end = payments.agg(F.max("payment_date")).first()[0]
    users = distinct_users(app_users.where("signup_date is not null")).select("user_id", "signup_date")
    steps = app_events.where("user_id is not null").select("user_id", "event_time", canonical_label(F.col("event_name")).alias("name"))
    steps = steps.where(F.col("name").isin("onboarding_complete", "add_payment_method")).groupBy("user_id", "name").agg(F.min(F.to_date("event_time")).alias("day"))
    money = payments.dropDuplicates(["transaction_id"]).groupBy("user_id", "payment_date").agg(
        F.count_if(F.col("amount") > 0).alias("charges"), F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("charged"), F.sum("amount").alias("paid")
    )
    age = F.datediff("payment_date", "signup_date")
    early, later = age < FIRST_DAYS, age.between(FIRST_DAYS, HORIZON_DAYS - 1)
    money = money.join(users, "user_id").groupBy("user_id").agg(
        *(F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(f"{name}_{c}") for name, when in (("early", early), ("later", later)) for c in ("charges", "charged", "paid"))
    )
    in_time = F.datediff("day", "signup_date") < FIRST_DAYS
    steps = steps.join(users, "user_id").where(in_time).groupBy("user_id").agg(F.count("*").alias("steps"))
    found = users.join(money, "user_id", "left").join(steps, "user_id", "left").fillna(0, subset=["early_charges", "later_charges", "steps"])
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("early_charged", "later_charged", "early_paid", "later_paid")}
    days = F.least(F.datediff(F.lit(end), "signup_date") + 1, F.lit(HORIZON_DAYS)) - FIRST_DAYS
    segment = 3 * F.least("early_charges", F.lit(2)) + F.least("steps", F.lit(2))
    return found.withColumns(zero).withColumn("days", F.greatest(F.coalesce(days, F.lit(0)), F.lit(0))).withColumn("segment", segment.cast("int"))


def charging_days(users: DataFrame, payments: DataFrame) -> np.ndarray:
    """For each number of days after the first week, how many average days of charges they hold.

    Charges grow rarer with age, so the early days of the horizon count for
    more. Measured on the users who were followed to its end; there is one row
    per day of age.
    """
    span = HORIZON_DAYS - FIRST_DAYS
    whole = users.where(F.col("days") == span).select("user_id", "signup_date")
    daily = payments.where("amount > 0").groupBy("user_id", "payment_date").agg(F.count_distinct("transaction_id").alias("charges"))
    age = (F.datediff("payment_date", "signup_date") - FIRST_DAYS).alias("age")
    rows = daily.join(whole, "user_id").groupBy(age).agg(F.sum("charges").alias("charges")).where(F.col("age").between(0, span - 1)).collect()
    charges = np.zeros(span + 1)
    for row in rows:
        charges[row.age + 1] = row.charges
    return np.cumsum(charges) * span / charges.sum() if rows else np.arange(span + 1.0)


def lifetime_value(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per user with a signup date, forecast from the first week; refunds are taken off.

    * ``first_week_revenue``, ``expected_charges`` (after that week) and ``expected_value`` of each
    * ``forecast``: revenue within 90 days of signup
    * ``actual``: what it was, null if the payments table ends earlier
    * ``in_holdout``: whether the user was kept out of fitting
    """
    users = kept(first_week(app_users, app_events, payments), "ltv_forecast_model")
    known = users.where(~in_holdout())
    # A segment has at most as many groups as there are days times different counts.
    groups = known.where("days > 0").groupBy("segment", "days", "later_charges").agg(F.count("*").alias("users")).toPandas()
    groups["days"] = charging_days(known, payments)[groups.days.to_numpy(int)]
    groups = groups[groups.days > 0]
    rates = {int(s): fit_counts(*(g[c].to_numpy(float) for c in ("later_charges", "days", "users"))) for s, g in groups.groupby("segment")}
    charges = F.col("early_charges") + F.col("later_charges")
    mean = (F.col("early_charged") + F.col("later_charged")) / charges
    # Means to three digits, so that their number is bounded.
    digits = F.pow(F.lit(10.0), F.floor(F.log10(mean)) - 2)
    values = known.where(charges > 0).groupBy(charges.alias("charges"), (F.round(mean / digits) * digits).alias("mean")).agg(F.count("*").alias("users")).toPandas()
    p, q, scale = fit_values(*(values[c].to_numpy(float) for c in ("charges", "mean", "users"))) if len(values) else (1.0, 2.0, 0.0)
    left = known.agg(F.sum("later_paid") / F.sum("later_charged")).first()[0]

    rate = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for s, (shape, size) in rates.items() for x in (s, shape / size))), F.col("segment")), F.lit(0.0)) if rates else F.lit(0.0)
    value = p * (scale + F.col("early_charged")) / (p * F.col("early_charges") + q - 1)
    forecast = users.withColumn("expected_charges", rate * (HORIZON_DAYS - FIRST_DAYS)).withColumn("expected_value", value)
    return forecast.select(
        "user_id",
        F.col("early_paid").alias("first_week_revenue"),
        "expected_charges",
        "expected_value",
        (F.col("early_paid") + F.col("expected_charges") * F.col("expected_value") * F.lit(1.0 if left is None else float(left))).alias("forecast"),
        F.when(F.col("days") == HORIZON_DAYS - FIRST_DAYS, F.col("early_paid") + F.col("later_paid")).alias("actual"),
        in_holdout().alias("in_holdout"),
    )
