"""The one-row executive summary of the experiment, as numbers and as report-ready text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import fixed_text, percent_text
from pulsekit.operators.experiment import ab_test_report_of
from pulsekit.operators.revenue import group_metrics_of, segment_metrics_of, top_segments
from pulsekit.operators.users import distinct_users, with_revenue
from pulsekit.schemas import CONTROL, TEST

# Each number of the summary with the text format it gets: (column, kind, places).
SUMMARY_TEXT = (
    ("control_conversion", "percent", 2),
    ("test_conversion", "percent", 2),
    ("conversion_uplift", "percent", 2),
    ("conversion_p_value", "fixed", 4),
    ("control_arpu", "fixed", 2),
    ("test_arpu", "fixed", 2),
    ("arpu_uplift", "percent", 2),
    ("arpu_p_value", "fixed", 4),
    ("best_segment_revenue", "fixed", 2),
)


def executive_summary(app_users: DataFrame, payments: DataFrame) -> DataFrame:
    """Arm conversion and ARPU, both uplifts and p-values, and the best segment, in one row.

    The three source reports share one per-user revenue plan, so identical
    exchanges are reused; each reduces to one partial row, and stacking them
    and taking ``max`` per column merges them without any join. A missing part
    (no segments at all) leaves its columns null.
    """
    users_with_revenue = with_revenue(distinct_users(app_users), payments)
    metrics = group_metrics_of(users_with_revenue)

    def arm_value(arm: str, column: str):
        return F.when(F.col("ab_group") == arm, F.col(column))

    arms = metrics.select(
        arm_value(CONTROL, "conversion_rate").alias("control_conversion"),
        arm_value(TEST, "conversion_rate").alias("test_conversion"),
        arm_value(CONTROL, "arpu").alias("control_arpu"),
        arm_value(TEST, "arpu").alias("test_arpu"),
    )
    report = ab_test_report_of(users_with_revenue)

    def metric_value(metric: str, column: str):
        return F.when(F.col("metric") == metric, F.col(column))

    tests = report.select(
        metric_value("purchase_conversion", "relative_uplift").alias("conversion_uplift"),
        metric_value("purchase_conversion", "p_value").alias("conversion_p_value"),
        metric_value("arpu", "relative_uplift").alias("arpu_uplift"),
        metric_value("arpu", "p_value").alias("arpu_p_value"),
    )
    best = top_segments(segment_metrics_of(users_with_revenue), k=1).select(
        F.col("segment").alias("best_segment"), F.col("revenue").alias("best_segment_revenue")
    )
    numbers = [
        "control_conversion",
        "test_conversion",
        "conversion_uplift",
        "conversion_p_value",
        "control_arpu",
        "test_arpu",
        "arpu_uplift",
        "arpu_p_value",
        "best_segment",
        "best_segment_revenue",
    ]
    stacked = arms.unionByName(tests, allowMissingColumns=True).unionByName(best, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in numbers])
    texts = [
        (percent_text(c, places) if kind == "percent" else fixed_text(c, places)).alias(f"{c}_text")
        for c, kind, places in SUMMARY_TEXT
    ]
    return row.select(*numbers, *texts)
