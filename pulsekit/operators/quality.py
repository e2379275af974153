"""Data-quality reports over the raw tables: rule violations, label variants, repeats, orphans, clocks.

None of them changes data; they count and list what the reports downstream
would silently absorb or drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import micros_between
from pulsekit.operators.users import REVENUE_TYPE, distinct_users, with_revenue
from pulsekit.schemas import ARMS, CHANNELS, EVENT_NAMES, PLATFORMS, PRODUCT_TYPES, TABLE_SCHEMAS

# Unicode white space as understood by Python's str.strip(): Unicode separators
# plus the C0 controls TAB..CR, FS..US and NEXT LINE (U+0085).
_EDGE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+"

# Device times before this instant are impossible for the study's event log.
STUDY_CLOCK_START = "2025-12-01 00:00:00"
STUDY_CLOCK_END = "2026-07-01 00:00:00"


def canonical_label(c: Column) -> Column:
    """A label with leading and trailing Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, f"^{_EDGE_SPACE}|{_EDGE_SPACE}$", ""))


def _long_rules(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One aggregate row with a column per rule and ``table_rows`` -> one row per rule."""
    rows = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules]
    )
    return counts.select(F.lit(table).alias("table_name"), F.inline(rows), F.col("table_rows").cast("long"))


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` value occurs on more than one row (null keys never repeat)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated"))


def _known_ids(app_users: DataFrame) -> DataFrame:
    return app_users.select("user_id").distinct().withColumn("known", F.lit(True))


def _rows_per_user(df: DataFrame, extra=()) -> DataFrame:
    """Rows (and optional sums) per ``user_id`` before any join: the heavy users collapse here."""
    return df.groupBy("user_id").agg(F.count("*").alias("rows"), *extra)


def validate_inputs(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Counts of rule violations per table and rule, zero counts included; changes no data."""
    users_counts = app_users.agg(
        F.count("*").alias("table_rows"),
        F.count_if(F.col("signup_date").isNull()).alias("null_signup_date"),
        F.count_if(F.col("ab_group").isNull()).alias("null_ab_group"),
        F.count_if(F.col("ab_group").isNotNull() & ~F.col("ab_group").isin(*ARMS)).alias("unknown_ab_group"),
    ).withColumn("repeated_user_id", _repeated_rows(app_users, "user_id").scalar())
    users_rules = ["null_signup_date", "null_ab_group", "unknown_ab_group", "repeated_user_id"]

    known = _known_ids(app_users)
    ev = app_events
    unknown_events = (
        _rows_per_user(ev.where(F.col("user_id").isNotNull()))
        .join(known, "user_id", "left")
        .agg(F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("n"))
    )
    t = F.col("event_time")
    events_counts = ev.agg(
        F.count("*").alias("table_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(t.isNull()).alias("null_event_time"),
        F.count_if(~F.col("event_name").isin(*EVENT_NAMES)).alias("unknown_event_name"),
        F.count_if(
            t.isNotNull()
            & ((t < F.lit(STUDY_CLOCK_START).cast("timestamp_ntz")) | (t >= F.lit(STUDY_CLOCK_END).cast("timestamp_ntz")))
        ).alias("event_time_out_of_range"),
    ).select(
        "*",
        unknown_events.scalar().alias("unknown_user"),
        _repeated_rows(ev, "event_id").scalar().alias("repeated_event_id"),
    )
    events_rules = [
        "null_user_id",
        "null_event_time",
        "unknown_user",
        "unknown_event_name",
        "repeated_event_id",
        "event_time_out_of_range",
    ]

    unknown_payments = (
        _rows_per_user(payments.where(F.col("user_id").isNotNull()))
        .join(known, "user_id", "left")
        .agg(F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("n"))
    )
    payments_counts = payments.agg(
        F.count("*").alias("table_rows"),
        F.count_if(F.col("payment_date").isNull()).alias("null_payment_date"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
    ).select(
        "*",
        unknown_payments.scalar().alias("unknown_user"),
        _repeated_rows(payments, "transaction_id").scalar().alias("repeated_transaction_id"),
    )
    payments_rules = ["null_payment_date", "null_amount", "unknown_user", "repeated_transaction_id", "negative_amount"]
    return (
        _long_rules("app_users", users_counts, users_rules)
        .unionByName(_long_rules("app_events", events_counts, events_rules))
        .unionByName(_long_rules("payments", payments_counts, payments_rules))
    )


# The audited categorical columns and their documented labels.
AUDITED_LABELS = (
    ("app_users", "ab_group", ARMS),
    ("app_users", "channel", CHANNELS),
    ("app_users", "platform", PLATFORMS),
    ("app_events", "event_name", EVENT_NAMES),
    ("payments", "product_type", PRODUCT_TYPES),
)


def label_variants_audit(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored labels that differ from their trimmed, lower-cased form, with row counts.

    Each column is first reduced to its distinct values with counts, so the
    canonical form is computed once per distinct label, not once per row.
    """
    tables = {"app_users": app_users, "app_events": app_events, "payments": payments}
    parts = []
    for table, column, labels in AUDITED_LABELS:
        counted = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count("*").alias("rows"))
            .withColumn("canonical_value", canonical_label(F.col("raw_value")))
            .where(F.col("raw_value") != F.col("canonical_value"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                "canonical_value",
                "rows",
                F.col("canonical_value").isin(*labels).alias("canonical_known"),
            )
        )
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_events_report(app_events: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, distinct arrivals, arrival span, same content."""
    content = F.struct("user_id", "event_time", "event_name")
    return (
        app_events.groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("ingested_at").alias("arrivals"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min(content).alias("lo"),
            F.max(content).alias("hi"),
        )
        .where(F.col("copies") > 1)
        .select(
            "event_id",
            "copies",
            "arrivals",
            "first_ingested_at",
            "last_ingested_at",
            F.col("lo").eqNullSafe(F.col("hi")).alias("same_content"),
        )
    )


def duplicate_payments_report(payments: DataFrame) -> DataFrame:
    """Transaction ids posted more than once, whether the copies agree, and the money they add twice."""
    content = F.struct("user_id", "payment_date", "amount", "product_type")
    return (
        payments.groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(content).alias("lo"),
            F.max(content).alias("hi"),
            F.sum("amount").alias("total"),
            F.first("amount").alias("one"),
        )
        .where(F.col("copies") > 1)
        .select(
            "transaction_id",
            "copies",
            F.col("lo").eqNullSafe(F.col("hi")).alias("same_content"),
            (F.coalesce(F.col("total"), F.lit(0)) - F.col("one")).cast(REVENUE_TYPE).alias("excess_amount"),
        )
    )


def orphan_facts(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows of events and payments whose non-null user is missing from the user table."""
    known = _known_ids(app_users)

    def orphans(df: DataFrame, table: str, with_amount: bool) -> DataFrame:
        extra = [F.sum("amount").alias("amount")] if with_amount else []
        per_user = _rows_per_user(df.where(F.col("user_id").isNotNull()), extra).join(known, "user_id", "left")
        orphan = F.col("known").isNull()
        amount = (
            F.coalesce(F.sum(F.when(orphan, F.col("amount"))), F.lit(0)).cast(REVENUE_TYPE)
            if with_amount
            else F.lit(None).cast(REVENUE_TYPE)
        )
        total = df.select(F.count("*").alias("n"))
        return per_user.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_users"),
            amount.alias("orphan_amount"),
        ).select("table_name", "orphan_rows", "orphan_users", total.scalar().alias("total_rows"), "orphan_amount")

    return orphans(app_events, "app_events", False).unionByName(orphans(payments, "payments", True))


# Lateness buckets of (ingested_at - event_time), in report order.
LATENESS_BUCKETS = ("missing_time", "ahead", "on_time", "late", "very_late")
_HOUR_MICROS = 3_600 * 1_000_000


def late_event_report(app_events: DataFrame) -> DataFrame:
    """How late events reach the log, in five fixed buckets, all present even when empty."""
    lag = micros_between("event_time", "ingested_at")
    bucket = (
        F.when(F.col("event_time").isNull(), "missing_time")
        .when(lag < 0, "ahead")
        .when(lag <= _HOUR_MICROS, "on_time")
        .when(lag <= 24 * _HOUR_MICROS, "late")
        .otherwise("very_late")
    )
    per_event = (
        app_events.select("event_id", bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("bucket", "event_id")
        .agg(F.count("*").alias("rows"), F.max("lag").alias("lag"))
    )
    per_bucket = per_event.groupBy("bucket").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("distinct_events"), F.max("lag").alias("lag")
    )
    buckets = app_events.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(b) for b in LATENESS_BUCKETS])).alias("pos", "bucket")
    )
    return (
        F.broadcast(buckets)
        .join(per_bucket, "bucket", "left")
        .select(
            "bucket",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("distinct_events"), F.lit(0)).cast("long").alias("distinct_events"),
            F.floor(F.col("lag") / F.lit(1_000_000.0)).cast("long").alias("max_lag_seconds"),
            "pos",
        )
        .drop("pos")
    )


def clock_anomalies(app_events: DataFrame) -> DataFrame:
    """Event rows whose device time is before the study or after the row reached the log."""
    t = F.col("event_time")
    reason = F.when(t < F.lit(STUDY_CLOCK_START).cast("timestamp_ntz"), "before_study").when(
        t > F.col("ingested_at"), "after_ingestion"
    )
    return app_events.where(t.isNotNull()).select(
        "event_id", "user_id", "event_time", "ingested_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def funnel_payment_consistency(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Users whose purchase event and payment ledger disagree about whether they bought."""
    purchasers = (
        app_events.where((F.col("event_name") == "purchase") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.lit(True).alias("has_purchase_event"))
    )
    users = with_revenue(distinct_users(app_users).select("user_id", "ab_group"), payments)
    return (
        users.join(purchasers, "user_id", "left")
        .select(
            "user_id",
            "ab_group",
            F.coalesce(F.col("has_purchase_event"), F.lit(False)).alias("has_purchase_event"),
            "revenue",
            "is_buyer",
        )
        .where(F.col("has_purchase_event") != F.col("is_buyer"))
    )


def table_profile(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored rows (repeats counted) and declared column count of each input table."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(TABLE_SCHEMAS[name].fields)).alias("n_columns")
        )
        for name, df in (("app_users", app_users), ("app_events", app_events), ("payments", payments))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
