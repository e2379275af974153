"""The cleaned analysis table: one row per user with canonical labels, stage times and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.quality import STUDY_CLOCK_START, canonical_label
from pulsekit.operators.users import REVENUE_TYPE, distinct_users

#: Column that holds the first time of each funnel event.
STAGE_TIMES = {
    "visit": "visited_at",
    "signup": "signed_up_at",
    "onboarding_complete": "onboarded_at",
    "add_payment_method": "payment_method_at",
    "purchase": "purchased_at",
}


def possible_time() -> Column:
    """Whether an event's time lies between the earliest possible one and the event's arrival."""
    return (F.col("event_time") >= F.lit(STUDY_CLOCK_START).cast("timestamp_ntz")) & (F.col("event_time") <= F.col("ingested_at"))


def clean_user_facts(spark: SparkSession, app_users: DataFrame, app_events: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Writes the cleaned table to ``out_dir``, replacing an older one, and reads it back.

    Labels lose outer white space and case, events with impossible times are
    ignored, and a transaction posted twice counts once.
    """
    stages = (
        app_events.where(F.col("user_id").isNotNull() & possible_time())
        .select("user_id", "event_time", canonical_label(F.col("event_name")).alias("stage"))
        .groupBy("user_id")
        .agg(*[F.min(F.when(F.col("stage") == name, F.col("event_time"))).alias(column) for name, column in STAGE_TIMES.items()])
    )
    money = payments.dropDuplicates(["transaction_id"]).groupBy("user_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    labels = {c: canonical_label(F.col(c)) for c in ("ab_group", "channel", "platform")}
    facts = distinct_users(app_users).withColumns(labels).join(stages, "user_id", "left").join(money, "user_id", "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE)
    table = facts.select(*app_users.columns, *STAGE_TIMES.values(), F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), revenue.alias("revenue"), (revenue > 0).alias("is_buyer"))
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir)
