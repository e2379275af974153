"""Searching all segments of users for a different effect of the experiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import chi2_one_df_p_value, ratio, relative_change, yates_chi2
from pulsekit.operators.quality import canonical_label
from pulsekit.operators.reference_sql import erfc_sql
from pulsekit.operators.users import distinct_users, with_revenue
from pulsekit.schemas import CONTROL, TEST

ATTRIBUTES = ("channel", "platform", "region", "age_group")


def adjusted_p_value(p_value: Column) -> Column:
    """Benjamini and Hochberg's adjustment of a column of p-values, nulls left out.

    One window over the whole table: meant for a table of test results, whose
    size depends on the number of tests, not of users.
    """
    rising = Window.orderBy(p_value.asc_nulls_last())
    tests = F.count(p_value).over(Window.partitionBy())
    return F.when(p_value.isNotNull(), p_value * tests / F.count(p_value).over(rising))


def uplift_segment_search(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Conversion of both arms in every segment, with p-values that allow for the number of segments.

    A segment is all users that share the given values of one to four
    attributes; attributes it leaves open are null, and users without a value
    belong to no segment that asks for one. Users are counted once per
    combination of all attributes, and the segments add up those counts.
    """
    labels = {c: canonical_label(F.col(c)) for c in ("ab_group", "channel", "platform")}
    users = with_revenue(distinct_users(app_users).withColumns(labels).where(F.col("ab_group").isin(CONTROL, TEST)), payments)
    arm = lambda name: F.col("ab_group") == name
    cells = users.groupBy(*ATTRIBUTES).agg(
        F.count_if(arm(CONTROL)).alias("control"), F.count_if(arm(TEST)).alias("test"),
        F.count_if(arm(CONTROL) & F.col("is_buyer")).alias("control_buyers"), F.count_if(arm(TEST) & F.col("is_buyer")).alias("test_buyers"),
    )
    sums = [F.sum(c).alias(name) for c, name in (("control", "control_users"), ("test", "test_users"), ("control_buyers", "control_bought"), ("test_buyers", "test_bought"))]
    segments = cells.cube(*ATTRIBUTES).agg(*sums, *(F.grouping(c).alias(f"any_{c}") for c in ATTRIBUTES))
    given = reduce(Column.__and__, ((F.col(f"any_{c}") == 1) | F.col(c).isNotNull() for c in ATTRIBUTES))
    not_all = reduce(Column.__or__, (F.col(f"any_{c}") == 0 for c in ATTRIBUTES))
    segments = segments.where(given & not_all & (F.col("control_users") > 0) & (F.col("test_users") > 0))
    a, c = F.col("control_bought"), F.col("test_bought")
    tested = segments.select(
        *ATTRIBUTES,
        "control_users",
        "test_users",
        ratio(a, "control_users").alias("control_conversion"),
        ratio(c, "test_users").alias("test_conversion"),
        chi2_one_df_p_value(yates_chi2(a, F.col("control_users") - a, c, F.col("test_users") - c)).alias("p_value"),
    ).withColumn("step", adjusted_p_value(F.col("p_value")))
    # The adjusted value never falls as p-values rise: take the smallest step from here on.
    onwards = Window.orderBy(F.col("p_value").desc_nulls_first())
    return tested.select(
        *ATTRIBUTES, "control_users", "test_users", "control_conversion", "test_conversion",
        relative_change("test_conversion", "control_conversion").alias("relative_uplift"),
        "p_value",
        F.when(F.col("p_value").isNotNull(), F.least(F.min("step").over(onwards), F.lit(1.0))).alias("adjusted_p_value"),
    )


_TRIMMED = "lower(regexp_replace({0}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g'))"

#: The same search as one statement in DuckDB's dialect, for tests.
UPLIFT_SEGMENT_SEARCH_SQL = f"""
WITH u AS (
    SELECT DISTINCT user_id, {_TRIMMED.format('ab_group')} AS arm, {_TRIMMED.format('channel')} AS channel,
        {_TRIMMED.format('platform')} AS platform, region, age_group
    FROM app_users
), r AS (
    SELECT u.*, coalesce((SELECT sum(amount) FROM payments p WHERE p.user_id = u.user_id), 0) > 0 AS bought
    FROM u WHERE arm IN ('control', 'test')
), open AS (
    SELECT r.arm, r.bought, CASE WHEN m & 1 > 0 THEN channel END AS channel, CASE WHEN m & 2 > 0 THEN platform END AS platform,
        CASE WHEN m & 4 > 0 THEN region END AS region, CASE WHEN m & 8 > 0 THEN age_group END AS age_group
    FROM r, range(1, 16) AS masks(m)
    WHERE (m & 1 = 0 OR channel IS NOT NULL) AND (m & 2 = 0 OR platform IS NOT NULL)
        AND (m & 4 = 0 OR region IS NOT NULL) AND (m & 8 = 0 OR age_group IS NOT NULL)
), s AS (
    SELECT channel, platform, region, age_group, count_if(arm = 'control') AS n1, count_if(arm = 'test') AS n2,
        count_if(arm = 'control' AND bought)::DOUBLE AS a, count_if(arm = 'test' AND bought)::DOUBLE AS c
    FROM open GROUP BY ALL HAVING n1 > 0 AND n2 > 0
), x AS (
    SELECT *, (n1 + n2) * greatest(abs(a * (n2 - c) - (n1 - a) * c) - (n1 + n2) / 2, 0) ^ 2
        / nullif(n1::DOUBLE * n2 * (a + c) * (n1 + n2 - a - c), 0) AS x FROM s
), p AS (SELECT *, {erfc_sql('sqrt(x / 2)')} AS p FROM x),
q AS (
    SELECT *, p * count(p) OVER () / count(p) OVER (ORDER BY p NULLS LAST RANGE UNBOUNDED PRECEDING) AS step FROM p
)
SELECT channel, platform, region, age_group, n1 AS control_users, n2 AS test_users, a / n1 AS control_conversion,
    c / n2 AS test_conversion, CASE WHEN a > 0 THEN (c / n2) / (a / n1) - 1 END AS relative_uplift, p AS p_value,
    CASE WHEN p IS NOT NULL THEN
        least(1, min(step) OVER (ORDER BY p NULLS LAST RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS adjusted_p_value
FROM q"""
