"""Answering reports as SQL statements over named views of the three tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pulsekit.sources.tables import Tables

# View names the SQL statements refer to, per input table.
VIEW_NAMES = {"app_users": "users", "app_events": "events", "payments": "payments"}


def register_views(tables: Tables, names: dict[str, str] = VIEW_NAMES) -> None:
    """Registers each table as a temporary view, replacing any earlier view of that name."""
    for table, df in tables.as_dict().items():
        df.createOrReplaceTempView(names[table])


def statement(name: str) -> str:
    """The text of a packaged SQL statement."""
    return resources.files("pulsekit.plans").joinpath(f"{name}.sql").read_text()


def sql_over_views(spark: SparkSession, tables: Tables) -> DataFrame:
    """The arm funnel answered by one SQL statement with a common table expression.

    The views are registered on each call, so rerunning after the tables
    change gives the new answer; the plan is the same one Catalyst builds
    for the DataFrame form.
    """
    register_views(tables)
    return spark.sql(statement("funnel_by_group"))
