"""Structured Streaming versions of the event and payment reports.

Every job reads its table as a stream with a declared schema, runs all
available input with ``trigger(availableNow=True)`` and keeps its progress in
a checkpoint folder, so it can be stopped and started again at any point.

Outputs are written by ``foreachBatch`` into a ``batch_id`` partition with
dynamic partition overwrite. When a restarted query replays a batch that was
written but not committed, it rewrites the same partition, so nothing is
lost or counted twice. Deduplication across batches uses the streaming
``dropDuplicates`` state, which the checkpoint restores with the offsets;
counts kept per batch are additive, and a report sums them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.functions.columns import clamp, count_ratio_half_up, hour_start, ratio, week_start, whole_weeks
from pulsekit.operators import activity
from pulsekit.operators.clean import possible_time
from pulsekit.operators.funnel import STAGE_COLUMNS
from pulsekit.operators.retention import cohort_users
from pulsekit.operators.users import REVENUE_TYPE, beside_facts, distinct_users
from pulsekit.schemas import (
    ACTIVE_EVENTS,
    APP_EVENTS_SCHEMA,
    FUNNEL_RATES,
    FUNNEL_STAGES,
    MAX_RETENTION_WEEK,
    PAYMENTS_SCHEMA,
)

BATCH_ID = "batch_id"
#: Input of one micro-batch, in bytes of files; a larger file is a batch of its own.
BATCH_BYTES = 64 << 30
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Rows of a day's arrivals for each part of the state, where batches are days.
ROWS_A_STATE_PART = 100_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``folder`` (Parquet), optionally only files matching ``file_glob``.

    A micro-batch takes ``max_files_per_trigger`` files, or about ``batch_bytes`` where that is not given.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    return reader.parquet(folder)


def table_stream_source(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """Folder and file filter that stream the table stored at ``table_path``.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its parent folder, filtered to that file name.
    """
    path = table_path.rstrip("/")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rsplit("/", 1)[-1]):
        parent, name = path.rsplit("/", 1)
        return parent, name
    return path, None


def event_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return read_stream(spark, folder, APP_EVENTS_SCHEMA, file_glob, **kw)


def payment_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return read_stream(spark, folder, PAYMENTS_SCHEMA, file_glob, **kw)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows into its own partition, replacing a replayed batch."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, partitions: int | None = None) -> None:
    """Processes everything available now in micro-batches, then stops; resumes from ``checkpoint``.

    ``partitions`` is the number of parts of a new query's state; the session's shuffle partitions where it is not given.
    """
    conf = stream.sparkSession.conf
    session_partitions = conf.get(SHUFFLE_PARTITIONS)
    try:
        # A query keeps the settings that it starts with.
        conf.set(SHUFFLE_PARTITIONS, str(partitions or session_partitions))
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(SHUFFLE_PARTITIONS, session_partitions)
    query.awaitTermination()


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by all batches to ``path``; empty when no batch wrote there."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


def earlier_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``path`` (a replayed batch never sees itself)."""
    return read_output(spark, path, schema).where(F.col(BATCH_ID) < batch_id)


def stream_event_ingest(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Validates the streamed log, quarantines rows without user or time, appends new event ids.

    Within a batch the earliest arrival of an id wins; a row whose id is
    already stored with an earlier or equal arrival time is skipped. Returns
    the clean table, one row per event id.
    """
    clean_path, bad_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    columns = events.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        write_batch(batch.where(~ok), bad_path, batch_id)
        first = (
            batch.where(ok)
            .groupBy("event_id")
            .agg(F.min_by(F.struct(*columns), F.col("ingested_at")).alias("row"))
            .select("row.*")
        )
        stored = earlier_batches(spark, clean_path, APP_EVENTS_SCHEMA, batch_id).select(
            "event_id", F.col("ingested_at").alias("stored_at")
        )
        # Narrow the stored ids to those of this batch first: the batch side is
        # the build side, so adaptive execution can broadcast it.
        batch_ids = first.select("event_id").distinct()
        repeated = stored.join(batch_ids, "event_id", "left_semi")
        first = first.join(
            repeated,
            (first["event_id"] == repeated["event_id"]) & (repeated["stored_at"] <= first["ingested_at"]),
            "left_anti",
        )
        write_batch(first, clean_path, batch_id)
        batch.unpersist()

    run_to_end(events, handle, f"{out_dir}/_checkpoint")
    clean = read_output(spark, clean_path, APP_EVENTS_SCHEMA).drop(BATCH_ID)
    # In ingestion order every id is stored once; should a file land out of
    # order, an earlier copy arriving late is stored too and wins here.
    return clean.groupBy("event_id").agg(F.min_by(F.struct(*columns), F.col("ingested_at")).alias("row")).select("row.*")


def stream_user_sessions(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Every user's sessions, kept up to date as events stream in, however late.

    Each batch stores the pieces of sessions that its new events form on their
    own. Pieces that overlap or lie close enough make one session, whatever
    batch they came from, so no session ever closes and a late event may join
    two. An event id counts when it first arrives.
    """
    seen_path, pieces_path = f"{out_dir}/seen", f"{out_dir}/pieces"
    seen_schema = T.StructType([APP_EVENTS_SCHEMA["event_id"]])

    def pieces(batch: DataFrame) -> DataFrame:
        return activity.session_pieces(batch.select("user_id", "event_time"))

    schema = pieces(spark.createDataFrame([], APP_EVENTS_SCHEMA)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("user_id is not null and event_time is not null")
        first = known.groupBy("event_id").agg(F.min_by(F.struct("user_id", "event_time"), "ingested_at").alias("e")).select("event_id", "e.*")
        # Stored ids are narrowed to this batch's first, so only repeated ones are joined.
        repeated = earlier_batches(spark, seen_path, seen_schema, batch_id).select("event_id").join(first.select("event_id"), "event_id", "left_semi")
        new = first.join(repeated, "event_id", "left_anti").persist()
        write_batch(pieces(new), pieces_path, batch_id)
        write_batch(new.select("event_id"), seen_path, batch_id)
        new.unpersist()

    run_to_end(events, handle, f"{out_dir}/_checkpoint")
    return activity.session_report(read_output(spark, pieces_path, schema).drop(BATCH_ID))


def _delta_counts(
    spark: SparkSession,
    stream: DataFrame,
    count_batch: Callable[[DataFrame], DataFrame],
    out_dir: str,
    partitions: int | None = None,
) -> DataFrame:
    """Runs ``stream`` writing ``count_batch(batch)`` per batch; returns all per-batch rows."""
    path = f"{out_dir}/deltas"
    schema = count_batch(spark.createDataFrame([], stream.schema)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_batch(batch), path, batch_id)

    run_to_end(stream, handle, f"{out_dir}/_checkpoint", partitions)
    return read_output(spark, path, schema).drop(BATCH_ID)


def stream_funnel_by_group(spark: SparkSession, events: DataFrame, app_users: DataFrame, out_dir: str) -> DataFrame:
    """The arm funnel kept current as events stream in.

    The stream keeps each (user, stage) pair once; each batch adds its new
    pairs' users to the per-arm stage counts. Late and repeated rows change
    nothing. The final report equals the batch funnel.
    """
    users = distinct_users(app_users).select("user_id", "ab_group")
    names = [name for name, _ in FUNNEL_STAGES]
    pairs = (
        events.where(F.col("event_name").isin(*names) & F.col("user_id").isNotNull())
        .select("user_id", "event_name")
        .dropDuplicates(["user_id", "event_name"])
    )

    def count_batch(batch: DataFrame) -> DataFrame:
        return batch.join(beside_facts(users), "user_id").groupBy("ab_group", "event_name").agg(F.count("*").alias("n"))

    deltas = _delta_counts(spark, pairs, count_batch, out_dir)
    stage = {name: column for name, column in FUNNEL_STAGES}
    per_arm = deltas.groupBy("ab_group").agg(
        *[F.coalesce(F.sum(F.when(F.col("event_name") == n, F.col("n"))), F.lit(0)).alias(stage[n]) for n in names]
    )
    sizes = users.groupBy("ab_group").agg(F.count("*").alias("users"))
    joined = sizes.join(per_arm, sizes["ab_group"].eqNullSafe(per_arm["ab_group"]), "left").select(
        sizes["ab_group"], "users", *[F.coalesce(per_arm[c], F.lit(0)).cast("long").alias(c) for c in STAGE_COLUMNS]
    )
    return joined.select(
        "ab_group",
        "users",
        *STAGE_COLUMNS,
        *[count_ratio_half_up(c, "users", 4).alias(rate) for c, rate in FUNNEL_RATES],
    )


def stream_daily_active_users(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Distinct users per event day, late rows included however late; no row is dropped."""
    pairs = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", F.to_date("event_time").alias("activity_date"))
        .dropDuplicates(["user_id", "activity_date"])
    )
    deltas = _delta_counts(
        spark, pairs, lambda b: b.groupBy("activity_date").agg(F.count("*").alias("n")), out_dir
    )
    return deltas.groupBy("activity_date").agg(F.sum("n").cast("long").alias("active_users"))


def stream_hourly_event_counts(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Distinct event ids per (hour of event time, event name); each id counts once."""
    unique = (
        events.where(F.col("event_time").isNotNull())
        .select("event_id", hour_start("event_time").alias("hour_start"), "event_name")
        .dropDuplicates(["event_id"])
    )
    deltas = _delta_counts(
        spark, unique, lambda b: b.groupBy("hour_start", "event_name").agg(F.count("*").alias("n")), out_dir
    )
    return (
        deltas.groupBy("hour_start", "event_name")
        .agg(F.sum("n").cast("long").alias("events"))
    )


def as_instant(c: Column) -> Column:
    """A zone-free timestamp as the instant with the same UTC wall-clock reading."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def as_wall_clock(c: Column) -> Column:
    """Inverse of ``as_instant``: the UTC wall-clock reading of an instant, zone-free."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def land_in_arrival_order(spark: SparkSession, events: DataFrame, folder: str) -> None:
    """Writes the log as files that a file stream reads in order of arrival.

    No file spans two days of arrivals. File streams read the oldest file
    first, so the files' times are set to their order; ``folder`` must lie on a
    file system that keeps them, as HDFS and shared disks do.
    """
    dated = events.withColumn("arrival_day", F.to_date("ingested_at"))
    dated.repartitionByRange("ingested_at").sortWithinPartitions("ingested_at").write.partitionBy("arrival_day").parquet(folder)
    files = sorted(spark.read.schema(events.schema).parquet(folder).inputFiles())
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(f)) for f in files]
    now = int(time.time() * 1000)
    for place, path in enumerate(paths):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(path, now - 1000 * (len(paths) - place), -1)


def state_parts(landed: DataFrame) -> int:
    """Parts of the state for a log from :func:`land_in_arrival_order`, by the rows of its fullest day.

    Every batch opens and saves each part, which for a day's few rows takes longer than counting them.
    """
    fullest = landed.groupBy("arrival_day").count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-fullest // ROWS_A_STATE_PART))


def stream_hourly_event_counts_watermarked(
    spark: SparkSession, events: DataFrame, out_dir: str, lateness: str = "2 hours", partitions: int | None = None
) -> DataFrame:
    """Distinct event ids per (hour, event name), without hours that closed before the row came.

    An hour closes once it ended ``lateness`` before the latest event time of
    the earlier micro-batches, and its ids leave the state then. Rows without
    a possible time (see :func:`possible_time`) are removed before they can
    move that time. ``partitions`` is the number of parts of the state.
    """
    unique = (
        events.where(possible_time())
        .withColumn("event_ts", as_instant(F.col("event_time")))
        .withWatermark("event_ts", lateness)
        .select("event_id", "event_name", F.window("event_ts", "1 hour").alias("hour"))
        .dropDuplicates(["event_id", "event_name", "hour"])
        .select(as_wall_clock(F.col("hour.start")).alias("hour_start"), "event_name")
    )
    deltas = _delta_counts(
        spark, unique, lambda b: b.groupBy("hour_start", "event_name").agg(F.count("*").alias("n")), out_dir, partitions
    )
    return deltas.groupBy("hour_start", "event_name").agg(F.sum("n").cast("long").alias("events"))


def stream_late_event_split(
    spark: SparkSession, events: DataFrame, out_dir: str, max_lag_hours: int = 48
) -> DataFrame:
    """Routes each arriving row to the on-time or the late table by how long it took to arrive.

    Late means a null event time or an arrival more than ``max_lag_hours``
    after it; a row timed after its arrival is on time. Returns both tables
    with a ``destination`` column.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at"))
    is_late = F.col("event_time").isNull() | (lag > F.lit(max_lag_hours * 3_600_000_000))
    routed = events.select("event_id", "event_time", "ingested_at", is_late.alias("is_late"))
    on_time_path, late_path = f"{out_dir}/on_time", f"{out_dir}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(~F.col("is_late")).drop("is_late"), on_time_path, batch_id)
        write_batch(batch.where(F.col("is_late")).drop("is_late"), late_path, batch_id)
        batch.unpersist()

    run_to_end(routed, handle, f"{out_dir}/_checkpoint")
    schema = T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("event_time", T.TimestampNTZType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
        ]
    )
    on_time = read_output(spark, on_time_path, schema).drop(BATCH_ID).withColumn("destination", F.lit("on_time"))
    late = read_output(spark, late_path, schema).drop(BATCH_ID).withColumn("destination", F.lit("late"))
    return on_time.unionByName(late)


def stream_revenue_by_arm(spark: SparkSession, payments: DataFrame, app_users: DataFrame, out_dir: str) -> DataFrame:
    """Running payment rows, payers and exact revenue per arm as payments stream in.

    Each micro-batch is summed per user before it meets the static user table,
    so a heavy user reaches the join as one row; payers are kept as a
    deduplicated (arm, user) set, rows and money as per-batch sums.
    """
    users = distinct_users(app_users).where(F.col("ab_group").isNotNull()).select("user_id", "ab_group")
    sums_path, payers_path = f"{out_dir}/sums", f"{out_dir}/payers"
    payer_schema = T.StructType([T.StructField("ab_group", T.StringType()), T.StructField("user_id", T.LongType())])

    def handle(rows: DataFrame, batch_id: int) -> None:
        paid = rows.where(F.col("amount").isNotNull()).groupBy("user_id")
        batch = paid.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount")).join(users, "user_id")
        batch.persist()
        write_batch(
            batch.groupBy("ab_group").agg(F.sum("rows").alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount")),
            sums_path,
            batch_id,
        )
        fresh = batch.select("ab_group", "user_id").distinct()
        seen = earlier_batches(spark, payers_path, payer_schema, batch_id).select("ab_group", "user_id")
        repeated = seen.join(fresh, ["ab_group", "user_id"], "left_semi")
        fresh = fresh.join(repeated, ["ab_group", "user_id"], "left_anti")
        write_batch(fresh, payers_path, batch_id)
        batch.unpersist()

    run_to_end(payments, handle, f"{out_dir}/_checkpoint")
    sums_schema = T.StructType(
        [
            T.StructField("ab_group", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("amount", T.DecimalType(28, 2)),
        ]
    )
    sums = read_output(spark, sums_path, sums_schema).groupBy("ab_group").agg(
        F.sum("rows").cast("long").alias("payment_rows"), F.sum("amount").cast(REVENUE_TYPE).alias("revenue")
    )
    payers = read_output(spark, payers_path, payer_schema).groupBy("ab_group").agg(F.count("*").alias("payers"))
    return (
        sums.join(payers, "ab_group", "left")
        .select("ab_group", "payment_rows", F.coalesce("payers", F.lit(0)).cast("long").alias("payers"), "revenue")
    )


def stream_cohort_retention(spark: SparkSession, events: DataFrame, app_users: DataFrame, out_dir: str) -> DataFrame:
    """Weekly cohort retention kept current as events stream in; no cell ever closes.

    The stream keeps each (user, event week) of activity once in its state.
    Each micro-batch joins its new pairs to the static cohort table inside
    ``foreachBatch`` (a batch plan, so skewed users are split) and stores the
    resulting (user, cohort week, week number) cells; the report counts
    distinct users per cell over all stored cells, so late rows update their
    cell however late they come, and weeks clamped together count a user once.
    """
    users = cohort_users(app_users)
    pairs = (
        events.where(
            F.col("event_name").isin(*ACTIVE_EVENTS) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        )
        .select("user_id", week_start("event_time").alias("event_week"))
        .dropDuplicates(["user_id", "event_week"])
    )
    path = f"{out_dir}/cells"
    cell_schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("cohort_week", T.DateType()),
            T.StructField("week_number", T.IntegerType()),
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = batch.join(beside_facts(users), "user_id").select(
            "user_id",
            "cohort_week",
            clamp(whole_weeks("event_week", "cohort_week"), 0, MAX_RETENTION_WEEK).alias("week_number"),
        )
        write_batch(cells.distinct(), path, batch_id)

    run_to_end(pairs, handle, f"{out_dir}/_checkpoint")
    sizes = users.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return (
        read_output(spark, path, cell_schema)
        .groupBy("cohort_week", "week_number")
        .agg(F.count_distinct("user_id").alias("active_users"))
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "week_number",
            "active_users",
            "cohort_size",
            ratio("active_users", "cohort_size").alias("retention_rate"),
        )
    )
