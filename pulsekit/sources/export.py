"""Exporting the event log in a global sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.schemas import APP_EVENTS_SCHEMA

EXPORT_ORDER = ("user_id", "event_time", "event_id", "ingested_at")


def export_sorted_events(
    spark: SparkSession, app_events: DataFrame, out_dir: str, partitions: int | None = None
) -> DataFrame:
    """Writes every event row to ``out_dir`` sorted by user, time, id and arrival, then reads it back.

    Range partitioning samples the full sort key, so a user with a third of
    all rows is split across several files by time instead of landing in one
    task. Files are numbered in range order, and each is sorted inside, so
    reading them by name yields the global order (ascending, nulls first).
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        app_events.repartitionByRange(n, *EXPORT_ORDER)
        .sortWithinPartitions(*EXPORT_ORDER)
        .write.mode("overwrite")
        .parquet(out_dir)
    )
    return spark.read.schema(APP_EVENTS_SCHEMA).parquet(out_dir)
