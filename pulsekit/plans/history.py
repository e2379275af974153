"""A dated history of the experiment report: what each day's report said, kept as it was.

The report of a day counts what had arrived by then. All missing days are
computed together: every user gets the day from which each fact about them
counts, these days are counted per arm, and running sums give the state of
each day. So the tables are read once, however many days are missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.columns import ratio
from pulsekit.operators.users import REVENUE_TYPE, experiment_users
from pulsekit.schemas import ARMS, FUNNEL_STAGES, STUDY_END, STUDY_START
from pulsekit.sources.tables import Tables

DAY = "as_of_date"
#: Event name and the column that counts the users who had it.
STAGES = tuple((name, "purchased" if name == "purchase" else column) for name, column in FUNNEL_STAGES)
COUNTS = ("users", *(column for _, column in STAGES), "buyers")
_REPORT = f"ab_group string, {', '.join(f'{c} bigint' for c in COUNTS)}, revenue {REVENUE_TYPE}, conversion_rate double, arpu double, {DAY} date"


def _changes(rows: DataFrame, day: Column, **amounts: Column) -> DataFrame:
    """What ``rows`` add to each arm's numbers, by the day from which they count."""
    return rows.groupBy("ab_group", day.alias(DAY)).agg(*(F.sum(amounts[c]).alias(c) if c in amounts else F.lit(0).alias(c) for c in (*COUNTS, "revenue")))


def daily_reports(tables: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """The report of every day from ``first`` to ``last``, two rows each: arms without users have zeros."""
    one = F.lit(1)
    users = experiment_users(tables.app_users.where(F.col("signup_date") <= F.lit(last))).select("user_id", "ab_group", "signup_date")
    seen = tables.app_events.where(F.col("event_name").isin(*(name for name, _ in STAGES)) & (F.col("ingested_at") < F.lit((last + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")))
    arrived = seen.groupBy("user_id").agg(*(F.min(F.when(F.col("event_name") == name, F.to_date("ingested_at"))).alias(column) for name, column in STAGES))
    reached = users.join(arrived, "user_id").select(
        "ab_group", "signup_date", F.inline(F.array(*(F.struct(F.lit(c).alias("stage"), F.col(c).alias("arrived")) for _, c in STAGES)))
    )
    money = tables.payments.where((F.col("payment_date") <= F.lit(last)) & F.col("amount").isNotNull()).groupBy("user_id", "payment_date").agg(F.sum("amount").alias("amount"))
    paid = users.join(money, "user_id").groupBy("user_id", "ab_group", F.greatest("signup_date", "payment_date").alias("day")).agg(F.sum("amount").alias("amount"))
    # A refund can turn a buyer back into a user without revenue.
    by_day = Window.partitionBy("user_id").orderBy("day")
    total = F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    paid = paid.withColumn("buys", (total > 0).cast("int"))
    paid = paid.withColumn("change", F.col("buys") - F.coalesce(F.lag("buys").over(by_day), F.lit(0)))

    counted = reached.where(F.col("arrived").isNotNull())
    changes = (
        _changes(users, F.col("signup_date"), users=one)
        .unionByName(_changes(counted, F.greatest("signup_date", "arrived"), **{c: (F.col("stage") == c).cast("int") for _, c in STAGES}))
        .unionByName(_changes(paid, F.col("day"), buyers=F.col("change"), revenue=F.col("amount")))
    )
    days = tables.app_users.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(DAY))
    empty = days.select(F.explode(F.array(*map(F.lit, ARMS))).alias("ab_group"), DAY, *(F.lit(0).alias(c) for c in (*COUNTS, "revenue")))
    # What counts since before the first day belongs to its state.
    daily = changes.withColumn(DAY, F.greatest(F.col(DAY), F.lit(first))).unionByName(empty).groupBy("ab_group", DAY).agg(*(F.sum(c).alias(c) for c in (*COUNTS, "revenue")))
    so_far = Window.partitionBy("ab_group").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    state = daily.select("ab_group", DAY, *(F.sum(c).over(so_far).cast("bigint").alias(c) for c in COUNTS), F.sum("revenue").over(so_far).cast(REVENUE_TYPE).alias("revenue"))
    return state.select("ab_group", *COUNTS, "revenue", ratio("buyers", "users").alias("conversion_rate"), ratio("revenue", "users").alias("arpu"), DAY)


def stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All reports kept in ``folder``, none if it is new."""
    try:
        found = spark.read.schema(_REPORT).parquet(folder)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        found = spark.createDataFrame([], _REPORT)
    return found.select(DAY, "ab_group", *COUNTS, "revenue", "conversion_rate", "arpu")


def add_reports(tables: Tables, folder: str, last: dt.date, first: dt.date = dt.date.fromisoformat(STUDY_START), again: Collection[dt.date] = ()) -> DataFrame:
    """Adds the reports that ``folder`` lacks from ``first`` to ``last``, and returns all of them.

    Stored reports stay as they are, even where the tables have changed since;
    only the days named in ``again`` are replaced. Each day is a partition of
    its own, so a run that was stopped goes on with the days it didn't finish.
    """
    spark = tables.app_users.sparkSession
    stored = {r[0] for r in stored_reports(spark, folder).select(DAY).distinct().collect()}
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    due = sorted({d for d in days if d not in stored} | set(again))
    if due:
        reports = daily_reports(tables, due[0], due[-1]).where(F.col(DAY).isin(due))
        # One task writes these few rows, so that a day's two rows appear together.
        reports.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(folder)
    return stored_reports(spark, folder)


#: The reports of all days of the study as one statement in DuckDB's dialect, for tests.
DAILY_REPORTS_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of_date, ab_group
    FROM generate_series(DATE '{STUDY_START}', DATE '{STUDY_END}', INTERVAL 1 DAY) AS s(d), (VALUES ('control'), ('test')) AS a(ab_group)
), u AS (
    SELECT DISTINCT user_id, ab_group, signup_date FROM app_users WHERE ab_group IN ('control', 'test') AND signup_date IS NOT NULL
), e AS (
    SELECT user_id, event_name, min(CAST(ingested_at AS DATE)) AS day FROM app_events GROUP BY ALL
), stages AS (
    SELECT d.as_of_date, d.ab_group, {', '.join(f"count_if(e.event_name = '{name}') AS {column}" for name, column in STAGES)}
    FROM days d JOIN u ON u.ab_group = d.ab_group AND u.signup_date <= d.as_of_date JOIN e ON e.user_id = u.user_id AND e.day <= d.as_of_date
    GROUP BY ALL
), sizes AS (
    SELECT d.as_of_date, d.ab_group, count(u.user_id) AS users
    FROM days d LEFT JOIN u ON u.ab_group = d.ab_group AND u.signup_date <= d.as_of_date GROUP BY ALL
), spent AS (
    SELECT d.as_of_date, d.ab_group, u.user_id, sum(p.amount) AS amount
    FROM days d JOIN u ON u.ab_group = d.ab_group AND u.signup_date <= d.as_of_date
    JOIN payments p ON p.user_id = u.user_id AND p.payment_date <= d.as_of_date GROUP BY ALL
), money AS (
    SELECT as_of_date, ab_group, count_if(amount > 0) AS buyers, sum(amount) AS revenue FROM spent GROUP BY ALL
)
SELECT as_of_date, ab_group, users, {', '.join(f'coalesce({column}, 0) AS {column}' for _, column in STAGES)},
    coalesce(buyers, 0) AS buyers, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
    coalesce(buyers, 0) / nullif(users, 0) AS conversion_rate, CAST(coalesce(revenue, 0) AS DOUBLE) / nullif(users, 0) AS arpu
FROM sizes LEFT JOIN stages USING (as_of_date, ab_group) LEFT JOIN money USING (as_of_date, ab_group)"""
