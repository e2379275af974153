"""The standard report bundle: five reports from one read of the raw tables, written as datasets."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import week_start
from pulsekit.operators.experiment import ab_test_report_of
from pulsekit.operators.funnel import STAGE_COLUMNS, funnel_of
from pulsekit.operators.retention import cohort_users, retention_of
from pulsekit.operators.revenue import group_metrics_of, segment_metrics_of
from pulsekit.operators.users import distinct_users, with_revenue
from pulsekit.schemas import ACTIVE_EVENTS, FUNNEL_STAGES
from pulsekit.sources.storage import kept
from pulsekit.sources.tables import Tables

BUNDLE_DATASETS = ("funnel_by_group", "ab_group_metrics", "segment_metrics", "ab_test_results", "cohort_retention")


def bundle_reports(tables: Tables) -> dict[str, DataFrame]:
    """The five reports from one read of each raw table.

    Per-user revenue feeds three reports, and what each user did in each week
    the other two. Both are stored in the shared folder, so they are computed
    once and their lineage is cut (an executor lost later reads them again, not
    the raw tables).
    """
    # Two independent jobs: together they keep the executors busy.
    with ThreadPoolExecutor(max_workers=2) as pool:
        revenue = pool.submit(kept, with_revenue(distinct_users(tables.app_users), tables.payments), "bundle_revenue")
        weeks = pool.submit(kept, user_weeks(tables.app_events), "bundle_weeks")
        users_with_revenue, weeks = revenue.result(), weeks.result()
    flags = weeks.groupBy("user_id").agg(*(F.bool_or(c).alias(c) for c in STAGE_COLUMNS))
    active = weeks.where("active and event_week is not null").select("user_id", "event_week")
    return {
        "funnel_by_group": funnel_of(users_with_revenue, flags, ["ab_group"]),
        "ab_group_metrics": group_metrics_of(users_with_revenue),
        "segment_metrics": segment_metrics_of(users_with_revenue),
        "ab_test_results": ab_test_report_of(users_with_revenue),
        "cohort_retention": retention_of(cohort_users(users_with_revenue), active),
    }


def user_weeks(app_events: DataFrame) -> DataFrame:
    """One row per user and event week: a flag for each funnel stage, and ``active`` for app openings and purchases."""
    stages = dict(FUNNEL_STAGES)
    known = app_events.where(F.col("event_name").isin(*{*stages, *ACTIVE_EVENTS}) & F.col("user_id").isNotNull())
    flags = [F.bool_or(F.col("event_name") == name).alias(column) for name, column in stages.items()]
    return known.groupBy("user_id", week_start("event_time").alias("event_week")).agg(*flags, F.bool_or(F.col("event_name").isin(*ACTIVE_EVENTS)).alias("active"))


def publish(df: DataFrame, folder: str) -> None:
    """Replaces the dataset in ``folder`` with ``df``, also when ``df`` is empty.

    The rows are written beside the folder first. Only a complete dataset is
    renamed to ``<folder>.ready``, and from there into place; the one it
    replaces is moved to ``<folder>.replaced-<id>``, not deleted. A stop in
    between leaves the old or the new version, and :func:`finish_swap` at the
    next start puts a ready one in place.
    """
    spark = df.sparkSession
    finish_swap(spark, folder)
    written = f"{folder}.writing-{uuid.uuid4().hex}"
    df.write.parquet(written)
    _rename(spark, written, f"{folder}.ready")
    finish_swap(spark, folder)


def finish_swap(spark: SparkSession, folder: str) -> None:
    """Moves a dataset that is ready into its place."""
    if _exists(spark, f"{folder}.ready"):
        if _exists(spark, folder):
            _rename(spark, folder, f"{folder}.replaced-{uuid.uuid4().hex}")
        _rename(spark, f"{folder}.ready", folder)


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _exists(spark: SparkSession, path: str) -> bool:
    system, hadoop = _file_system(spark, path)
    return system.exists(hadoop)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    system, hadoop = _file_system(spark, source)
    if not system.rename(hadoop, _file_system(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def report_bundle(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Writes each report to ``out_dir/<dataset>`` and returns ``dataset, n_rows`` read back.

    Each raw table is read once, and the reports are written concurrently. Each dataset is published on
    its own; rerunning after a stop republishes all five, so every folder
    ends wholly new.
    """
    base = out_dir.rstrip("/")
    reports = bundle_reports(tables)
    # The five writes are independent Spark jobs; submitting them together lets
    # their stages share the executors instead of running one after another.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = [pool.submit(publish, df, f"{base}/{name}") for name, df in reports.items()]
        for future in futures:
            future.result()
    counts = [
        spark.read.schema(reports[name].schema).parquet(f"{base}/{name}").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows"
        )
        for name in BUNDLE_DATASETS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
