"""Watching a running experiment as often as one likes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.columns import ratio
from pulsekit.operators.users import REVENUE_TYPE, experiment_users
from pulsekit.schemas import CONTROL, TEST

#: Users count once their first two weeks are over.
CONVERSION_DAYS = 14
FIRST_DAY, LAST_DAY = "2026-01-15", "2026-04-14"
#: Variance of the effects that the intervals are tuned to.
EFFECT_VARIANCE = 0.0001
ERROR_RATE = 0.05

ALWAYS_VALID_MONITORING_SQL = """
WITH u AS (
    SELECT user_id, min(signup_date) AS signup_date, min(ab_group) AS ab_group FROM app_users
    WHERE signup_date IS NOT NULL AND ab_group IN ('control', 'test') GROUP BY user_id
), c AS (
    SELECT u.user_id, u.ab_group, u.signup_date + 14 AS enters, coalesce(sum(p.amount), 0) > 0 AS converts
    FROM u LEFT JOIN payments p ON p.user_id = u.user_id AND p.payment_date BETWEEN u.signup_date AND u.signup_date + 13
    GROUP BY 1, 2, 3
), d AS (SELECT CAST(unnest(generate_series(DATE '2026-01-15', DATE '2026-04-14', INTERVAL 1 DAY)) AS DATE) AS as_of_date),
s AS (
    SELECT as_of_date, count(*) FILTER (WHERE ab_group = 'control') AS n0, count(*) FILTER (WHERE ab_group = 'test') AS n1,
        count(*) FILTER (WHERE ab_group = 'control' AND converts) AS c0, count(*) FILTER (WHERE ab_group = 'test' AND converts) AS c1
    FROM d LEFT JOIN c ON c.enters <= d.as_of_date GROUP BY as_of_date
), r AS (SELECT *, CASE WHEN n0 > 0 THEN c0 / n0 END AS p, CASE WHEN n1 > 0 THEN c1 / n1 END AS q FROM s),
v AS (SELECT *, CASE WHEN p * (1 - p) / n0 + q * (1 - q) / n1 > 0 THEN p * (1 - p) / n0 + q * (1 - q) / n1 END AS v FROM r),
w AS (SELECT *, sqrt(v * (v + 0.0001) / 0.0001 * (2 * ln(20) + ln((v + 0.0001) / v))) AS half,
    CASE WHEN v IS NOT NULL THEN least(1.0, sqrt((v + 0.0001) / v) * exp(-0.0001 * (q - p) * (q - p) / (2 * v * (v + 0.0001)))) END AS once FROM v)
SELECT as_of_date, n0 AS control_users, n1 AS test_users, q - p AS difference, q - p - half AS ci_low, q - p + half AS ci_high,
    min(once) OVER (ORDER BY as_of_date ROWS UNBOUNDED PRECEDING) AS p_value
FROM w"""


def always_valid_monitoring(app_users: DataFrame, payments: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The conversion difference of each day so far, with a confidence sequence and a p-value that allow any number of looks.

    The chance that any day's interval misses the true difference is at most
    ``ERROR_RATE``, and the p-value never rises. Columns: ``as_of_date,
    control_users, test_users, difference, ci_low, ci_high, p_value``.
    """
    users = experiment_users(app_users.where("signup_date is not null")).select("user_id", "ab_group", "signup_date")
    daily = payments.groupBy("user_id", "payment_date").agg(F.sum("amount").alias("paid"))
    early = F.datediff("payment_date", "signup_date").between(0, CONVERSION_DAYS - 1)
    paid = users.join(daily, "user_id").where(early).groupBy("user_id").agg(F.sum("paid").cast(REVENUE_TYPE).alias("paid"))
    entries = users.join(paid, "user_id", "left").groupBy(F.greatest(F.date_add("signup_date", CONVERSION_DAYS), F.lit(first_day).cast("date")).alias("as_of_date"))
    sums = {f"{arm}_{name}": F.count_if((F.col("ab_group") == arm) & when) for arm in (CONTROL, TEST) for name, when in (("users", F.lit(True)), ("buyers", F.coalesce(F.col("paid") > 0, F.lit(False))))}
    entries = entries.agg(*(column.alias(name) for name, column in sums.items()))
    days = app_users.sparkSession.sql(f"SELECT explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS as_of_date")
    # One row per calendar day is left here.
    so_far = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.join(entries, "as_of_date", "left").select("as_of_date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums))
    p, q = ratio("control_buyers", "control_users"), ratio("test_buyers", "test_users")
    rows = rows.withColumns({"p": p, "q": q}).withColumn("difference", F.col("q") - F.col("p"))
    variance = F.try_divide(F.col("p") * (1 - F.col("p")), F.col("control_users")) + F.try_divide(F.col("q") * (1 - F.col("q")), F.col("test_users"))
    rows = rows.withColumn("v", F.when(variance > 0, variance))
    v, d, t = F.col("v"), F.col("difference"), EFFECT_VARIANCE
    half = F.sqrt(v * (v + t) / t * (2 * math.log(1 / ERROR_RATE) + F.log((v + t) / v)))
    # Null while either arm is empty or without variance; least() alone would turn that into 1.
    once = F.when(v.isNotNull(), F.least(F.lit(1.0), F.sqrt((v + t) / v) * F.exp(-t * d * d / (2 * v * (v + t)))))
    return rows.select("as_of_date", "control_users", "test_users", "difference", (d - half).alias("ci_low"), (d + half).alias("ci_high"), F.min(once).over(so_far).alias("p_value"))
