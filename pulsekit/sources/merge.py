"""Keyed upserts of daily batches into a target table, rerunnable and restartable.

The target keeps one row per key. Batches are applied in order; the target
is a Parquet table partitioned by batch label, and a small log table records
which batches are applied. A group of pending batches is written with
dynamic partition overwrite (only those batches' partitions are replaced)
and logged afterwards, so:

* reapplying a logged batch is skipped, and
* a run stopped after the write but before the log rewrites exactly the same
  partitions when it resumes, so nothing is lost or repeated.

Because a later batch never wins over an earlier one (the earliest row per
key is kept), the new rows of all pending batches are found at once, before the
first is applied: the earliest of each key, unless the key is already stored.
So a run compares the keys once, however many batches it applies, and the
result does not depend on where the batch boundaries fall. The stored keys are
first narrowed to those the new rows carry, so only repeated keys take part in
the anti-join.

A day can grow after it was applied: the log keeps how many rows each day had
and a sum of their hashed keys. Where these differ, the day's rows with new
keys become one more numbered batch; nothing already stored is touched. Rows
without a batch date are treated as one more day, the last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.sources.storage import run_dir

BATCH = "batch"
# Label of the rows whose batch date is null; it sorts after every date.
NULL_BATCH = "null_date"


# What the log keeps of a day, to notice rows that arrive later.
_DAY_STATE = "rows bigint, keys decimal(38,0)"


def _log_schema() -> T.StructType:
    state = T.StructType.fromDDL(_DAY_STATE).fields
    return T.StructType([T.StructField(BATCH, T.StringType()), T.StructField("applied_at", T.TimestampType()), *state])


def applied_batches(spark: SparkSession, target_dir: str) -> dict[str, tuple]:
    """Labels of the batches applied to the target, each with the state of its day at that time."""
    try:
        log = spark.read.schema(_log_schema()).parquet(f"{target_dir}/_log")
        return {r[BATCH]: (r.rows, r["keys"]) for r in log.orderBy("applied_at").collect()}
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return {}
        raise


def pending_batches(days: dict[str, tuple], done: dict[str, tuple]) -> dict[str, str]:
    """The batch label of every day that is new or has changed since its last batch, in order."""
    pending = {}
    for day in sorted(days):
        earlier = sorted(b for b in done if b.startswith(day))
        if not earlier:
            pending[day] = day
        elif done[earlier[-1]] != days[day]:
            pending[day] = f"{day}-{len(earlier):06d}"
    return pending


def batch_rows(source: DataFrame, day_column: str, days: Sequence[str]) -> DataFrame:
    """The rows of these days, by a range on the stored column itself so that the scan can skip the rest."""
    kind = source.schema[day_column].dataType.simpleString()
    first, last = dt.date.fromisoformat(days[0]), dt.date.fromisoformat(days[-1]) + dt.timedelta(days=1)
    column = F.col(day_column)
    inside = (column >= F.lit(first.isoformat()).cast(kind)) & (column < F.lit(last.isoformat()).cast(kind))
    return source.where(inside).withColumn(BATCH, event_day_label(day_column)).where(F.col(BATCH).isin(*days))


def new_rows(source: DataFrame, key: str, day_column: str, order_by: str | None, pending: dict[str, str], stored: DataFrame | None) -> DataFrame:
    """The rows that the ``pending`` days add to the ``stored`` keys, with their batch: the first of each key."""
    dated = [day for day in pending if day != NULL_BATCH]
    rows = batch_rows(source, day_column, dated) if dated else None
    if NULL_BATCH in pending:
        undated = source.where(F.col(day_column).isNull()).withColumn(BATCH, F.lit(NULL_BATCH))
        rows = rows.unionByName(undated) if dated else undated
    grown = {day: batch for day, batch in pending.items() if day != batch}
    if grown:
        rows = rows.replace(grown, subset=[BATCH])
    first = F.struct(BATCH, *([order_by] if order_by else []))
    best = rows.groupBy(key).agg(F.min_by(F.struct(*source.columns, BATCH), first).alias("row")).select("row.*")
    if stored is None:
        return best
    # The build side of the semi-join is the (smaller) new keys: adaptive execution
    # can broadcast them after measuring their size, so the stored keys are only scanned.
    repeated = stored.join(best.select(key), key, "left_semi")
    return best.join(repeated, key, "left_anti")


def merge_batches(
    spark: SparkSession,
    source: DataFrame,
    key: str,
    day_column: str,
    order_by: str | None,
    target_dir: str,
    batches_per_commit: int = 7,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Applies the source's pending batches, in date order, to the target at ``target_dir``.

    A batch is one calendar day of ``day_column``, or the rows that a day gained
    since. ``order_by`` picks the row kept per key within a batch (the
    smallest), or any row when rows sharing a key are identical.
    ``stop_after_commits`` ends the run early, as a stop would. Returns the
    target rows of all applied batches.
    """
    columns = source.columns
    key_sum = F.sum(F.xxhash64(key).cast("decimal(38,0)"))
    state = source.groupBy(event_day_label(day_column).alias("day")).agg(F.count("*").alias("rows"), key_sum.alias("keys"))
    days = {r.day: (r.rows, r["keys"]) for r in state.collect()}
    done = applied_batches(spark, target_dir)
    pending = pending_batches(days, done)
    dated = [d for d in pending if d != NULL_BATCH]
    groups = [dated[i : i + batches_per_commit] for i in range(0, len(dated), batches_per_commit)]
    if NULL_BATCH in pending:
        groups.append([NULL_BATCH])
    data_dir = f"{target_dir}/data"
    data_schema = T.StructType([*source.schema.fields, T.StructField(BATCH, T.StringType())])

    groups = groups[:stop_after_commits]
    applying = {day: pending[day] for group in groups for day in group}
    staged_dir = run_dir(spark, "merge_batches")
    if applying:
        stored = spark.read.schema(data_schema).parquet(data_dir).where(~F.col(BATCH).isin(*applying.values())).select(key) if done else None
        # Neighbouring tasks get neighbouring batches, so each batch has few files.
        new_rows(source, key, day_column, order_by, applying, stored).repartitionByRange(BATCH, key).write.partitionBy(BATCH).parquet(staged_dir)

    for group in groups:
        staged = spark.read.schema(data_schema).parquet(staged_dir)
        (
            staged.where(F.col(BATCH).isin(*(pending[day] for day in group)))
            .select(*columns, BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(data_dir)
        )
        log_rows = spark.createDataFrame([(pending[d], *days[d]) for d in group], f"{BATCH} string, {_DAY_STATE}")
        log_rows.withColumn("applied_at", F.current_timestamp()).write.mode("append").parquet(f"{target_dir}/_log")
        done.update({pending[d]: days[d] for d in group})

    if not done:
        return spark.createDataFrame([], source.schema)
    applied = spark.read.schema(_log_schema()).parquet(f"{target_dir}/_log").select(BATCH).distinct()
    return (
        spark.read.schema(data_schema)
        .parquet(data_dir)
        .join(F.broadcast(applied), BATCH, "left_semi")
        .select(*columns)
    )


def event_day_label(column: str) -> Column:
    """Batch label of a timestamp or date column: its calendar day, nulls last."""
    return F.coalesce(F.date_format(F.to_date(F.col(column)), "yyyy-MM-dd"), F.lit(NULL_BATCH))


def events_merge_by_event_id(
    spark: SparkSession, app_events: DataFrame, target_dir: str, **kwargs
) -> DataFrame:
    """Upserts events arriving in daily batches (by ``ingested_at`` day) keyed by ``event_id``.

    The earliest arrival of each event id is kept.
    """
    return merge_batches(
        spark, app_events, "event_id", "ingested_at", "ingested_at", target_dir, **kwargs
    )


def payments_merge_by_transaction(
    spark: SparkSession, payments: DataFrame, target_dir: str, **kwargs
) -> DataFrame:
    """Upserts payments arriving in daily batches (by ``payment_date``) keyed by ``transaction_id``.

    Rows with a null date come last in every run; rows sharing an id are copies.
    """
    return merge_batches(
        spark, payments, "transaction_id", "payment_date", None, target_dir, **kwargs
    )
