"""Validating ingestion: quarantine rows that miss required values, drop repeats, write clean tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.sources.tables import Tables

# Required columns per table, in the order that names the quarantine reason.
REQUIRED = {
    "app_users": ("signup_date", "ab_group"),
    "app_events": ("user_id", "event_time"),
    "payments": ("payment_date", "amount"),
}


def quarantine_reason(required: tuple[str, ...]) -> Column:
    """``null_<column>`` for the first required column that is null, else null."""
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return reason


def deduplicate(name: str, good: DataFrame) -> DataFrame:
    """Distinct rows; for events, one row per ``event_id``: its earliest arrival."""
    if name != "app_events":
        return good.distinct()
    return (
        good.groupBy("event_id")
        .agg(F.min_by(F.struct(*good.columns), F.col("ingested_at")).alias("row"))
        .select("row.*")
    )


def ingest_raw_tables(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Writes ``out_dir/clean/<table>`` and ``out_dir/quarantine/<table>``; returns counts per table.

    Values are copied unchanged (no trimming or re-casing). The counts are
    read back from the written tables: ``rows_read = rows_clean +
    rows_quarantined + rows_dropped_as_repeats``.
    """
    base = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> None:
        tagged = df.withColumn("reason", quarantine_reason(REQUIRED[name]))
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine/{name}")
        good = tagged.where(F.col("reason").isNull()).drop("reason")
        deduplicate(name, good).write.mode("overwrite").parquet(f"{base}/clean/{name}")

    items = list(tables.as_dict().items())
    # The three tables are independent; their write jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for future in [pool.submit(write, name, df) for name, df in items]:
            future.result()

    parts = []
    for name, df in items:
        quarantine_schema = T.StructType([*df.schema.fields, T.StructField("reason", T.StringType())])
        read = df.select(F.count("*").alias("n"))
        clean = spark.read.schema(df.schema).parquet(f"{base}/clean/{name}").select(F.count("*").alias("n"))
        quarantined = (
            spark.read.schema(quarantine_schema).parquet(f"{base}/quarantine/{name}").select(F.count("*").alias("n"))
        )
        parts.append(
            read.select(
                F.lit(name).alias("table_name"),
                F.col("n").alias("rows_read"),
                clean.scalar().alias("rows_clean"),
                quarantined.scalar().alias("rows_quarantined"),
            ).withColumn(
                "rows_dropped_as_repeats", F.col("rows_read") - F.col("rows_clean") - F.col("rows_quarantined")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
