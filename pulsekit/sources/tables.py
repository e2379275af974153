"""Reading the three raw tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsekit.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The three inputs of every report: users, their events and their payments."""

    app_users: DataFrame
    app_events: DataFrame
    payments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"app_users": self.app_users, "app_events": self.app_events, "payments": self.payments}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Reads app_users, app_events and payments from ``base_dir/<name>.parquet``."""
    return Tables(
        app_users=read_table(spark, base_dir, "app_users"),
        app_events=read_table(spark, base_dir, "app_events"),
        payments=read_table(spark, base_dir, "payments"),
    )
