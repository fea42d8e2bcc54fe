"""Streaming jobs over the event feed.

The feed is read with Structured Streaming's file source. Each micro-batch goes through
``foreachBatch``:

1. the batch is appended to a streaming bronze table exactly once: it is written to its own
   ``(event_date, batch_id)`` partitions with dynamic partition overwrite, so a batch replayed
   after a failure rewrites the same files instead of adding copies;
2. every arrival day the batch touches is recomputed from *all* bronze rows of that day, so
   keep-first deduplication, validation and exact percentiles stay identical to the batch jobs
   no matter how the feed was split into batches or how often the job restarted;
3. downstream tables (silver, a gold table, window partials) replace exactly those days.

Progress is tracked by the streaming checkpoint; run with ``availableNow`` to consume what is
there and stop, or with a processing-time trigger to run continuously.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.functions.numeric import EXACT_SUM_TYPE, round_half_up
from chatpulse.functions.timecols import parse_instant
from chatpulse.operators import cleaning as C
from chatpulse.sources.storage import read_stored, remove_replaced, replace_days, replace_partitions, stored_partitions

# Late events carry timestamps up to three days before their arrival; watermarks wait longer.
WATERMARK_DELAY = "4 days"
LONGEST_DELAY = dt.timedelta(days=4)

# Files that a batch replaced stay this long for queries that still read them.
READERS_SECONDS = 3600

DayTable = Callable[[DataFrame], DataFrame]


def feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Stream Parquet files of the feed (bronze contract plus ``source_file``) from a folder."""
    reader = spark.readStream.schema(contract.BRONZE_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamLake:
    """Tables kept by the streaming jobs under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = f"{self.root}/bronze_stream"
        self.silver = f"{self.root}/silver"
        self.quarantine = f"{self.root}/quarantine/stage=silver"
        self.checkpoints = f"{self.root}/_checkpoints"

    def table(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


def _days(df: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in df.select("event_date").distinct().collect() if r[0] is not None)


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    lake: StreamLake,
    tables: dict[str, DayTable],
    with_sessions: bool = False,
) -> None:
    """Append one micro-batch to bronze (idempotently) and rebuild the days it touches."""
    days = _days(batch)
    if not days:
        return
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(lake.bronze)
    )
    bronze = (
        spark.read.schema(contract.BRONZE_SCHEMA)
        .parquet(lake.bronze)
        .where(F.col("event_date").isin(days))
        .select(*contract.BRONZE_COLUMNS)
    )
    with C.repeated_ids(bronze) as repeated:
        silver = C.clean_feed(bronze, repeated)
        replace_days(spark, silver, lake.silver, days, sort_within=("event_timestamp",))
        replace_days(spark, C.silver_rejects(bronze, repeated), lake.quarantine, days)
    stored = read_stored(spark, lake.silver, contract.SILVER_SCHEMA).where(F.col("event_date").isin(days))
    for name, build in tables.items():
        replace_days(spark, build(stored), lake.table(name), days)
    if with_sessions:
        refresh_sessions(spark, stored, lake)
    names = [*tables, *(["activity_sessions"] if with_sessions else [])]
    for table in (lake.silver, lake.quarantine, *map(lake.table, names)):
        remove_replaced(spark, table, seconds=READERS_SECONDS)


USER_BUCKETS = 64


def user_bucket() -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")


def refresh_sessions(spark: SparkSession, touched_silver: DataFrame, lake: StreamLake) -> None:
    """Recompute the activity sessions of every user bucket the batch touched.

    Sessions can span arrival days, so a late event may merge or split a user's sessions; the
    users of the touched buckets are re-sessionized from all their clean events and their
    bucket partitions replaced. The bucket list is bounded by ``USER_BUCKETS``.
    """
    buckets = sorted(
        r[0] for r in touched_silver.where(F.col("user_id").isNotNull()).select(user_bucket()).distinct().collect()
    )
    if not buckets:
        return
    silver = read_stored(spark, lake.silver, contract.SILVER_SCHEMA).where(user_bucket().isin(buckets))
    sessions = activity_sessions(silver).withColumn("user_bucket", user_bucket())
    partitions = [f"user_bucket={b}" for b in buckets]
    replace_partitions(spark, sessions, lake.table("activity_sessions"), ["user_bucket"], partitions)


def run_refresh_stream(
    spark: SparkSession,
    stream: DataFrame,
    lake_root: str,
    tables: dict[str, DayTable] | None = None,
    query_name: str = "feed",
    available_now: bool = True,
    with_sessions: bool = False,
):
    """Start (or resume from its checkpoint) the day-refresh stream; waits when ``available_now``."""
    lake = StreamLake(lake_root)
    tables = tables or {}
    writer = (
        stream.writeStream.queryName(f"{query_name}_{abs(hash(lake_root)) % 10**8}")
        .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, lake, tables, with_sessions))
        .option("checkpointLocation", f"{lake.checkpoints}/{query_name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_stream_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_stored(spark, StreamLake(lake_root).silver, contract.SILVER_SCHEMA).select(*contract.COLUMNS)


def read_stream_table(spark: SparkSession, lake_root: str, name: str) -> DataFrame | None:
    return read_stored(spark, StreamLake(lake_root).table(name))


# --- Hourly windows per model -----------------------------------------------------------------


def hourly_partials(silver: DataFrame) -> DataFrame:
    """Per arrival day, partial sums of each (UTC hour window, model) cell of clean responses."""
    responses = silver.where((F.col("event_type") == "model_response") & F.col("event_timestamp").isNotNull())
    return responses.groupBy(
        "event_date", F.window("event_timestamp", "1 hour").start.alias("window_start"), "model_name"
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != "success").alias("failures"),
        F.sum("total_latency_ms").alias("lat_sum"),
        F.count("total_latency_ms").alias("lat_n"),
        F.sum(F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE)).alias("cost"),
    )


def finalize_hourly(partials: DataFrame) -> DataFrame:
    """Combine the per-day partials of each hour window into the published metrics."""
    agg = partials.groupBy("window_start", "model_name").agg(
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
        F.sum("lat_sum").alias("_ls"),
        F.sum("lat_n").alias("_ln"),
        F.sum("cost").alias("_c"),
    )
    return agg.select(
        "window_start",
        "model_name",
        "responses",
        "failures",
        round_half_up(F.try_divide(F.col("_ls").cast("double"), F.col("_ln").cast("double")), 1).alias(
            "avg_latency_ms"
        ),
        F.coalesce(round_half_up(F.col("_c").cast("double"), 4), F.lit(0.0)).alias("total_cost_usd"),
    )


def stream_watermark(spark: SparkSession, lake_root: str) -> dt.datetime | None:
    """The time before which no more events are expected: the newest arrival day less the longest delay."""
    days = [p.split("=")[1] for p in stored_partitions(spark, StreamLake(lake_root).silver)]
    return dt.datetime.fromisoformat(max(days)) - LONGEST_DELAY if days else None


def read_hourly_windows(spark: SparkSession, lake_root: str) -> DataFrame:
    """All windows with their values so far; ``final`` once the watermark has passed a window's end."""
    partials = read_stream_table(spark, lake_root, "hourly_partials")
    if partials is None:
        partials = hourly_partials(spark.createDataFrame([], contract.SILVER_SCHEMA))
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return finalize_hourly(partials).withColumn("final", end <= _instant(stream_watermark(spark, lake_root)))


def _instant(utc: dt.datetime | None) -> F.Column:
    micros = None if utc is None else int(utc.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def hourly_model_windows(silver: DataFrame) -> DataFrame:
    """Batch definition of the hourly windows (used for checking and for backfills)."""
    return finalize_hourly(hourly_partials(silver))


# --- Activity sessions ------------------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60


def activity_sessions(silver: DataFrame) -> DataFrame:
    """Runs of a user's events separated by more than 30 minutes of inactivity.

    Events with an id repeated on several days count once. Two phases keep a very active user
    from landing in one task: events are first sessionized within (user, UTC day of event time)
    pieces, then the resulting fragments (far fewer rows than events) are stitched per user
    whenever the gap between one fragment's end and the next one's start is at most 30 minutes.
    """
    from pyspark.sql import Window

    gap_us = F.lit(SESSION_GAP_SECONDS * 1_000_000)
    events = C.earliest_copy(
        silver.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
            "event_id", "event_date", "user_id", "event_timestamp", "event_type", "estimated_cost_usd"
        )
    ).withColumn("_day", F.floor(F.unix_micros("event_timestamp") / F.lit(86_400_000_000)))
    piece = Window.partitionBy("user_id", "_day").orderBy("event_timestamp", "event_id")
    gap = F.unix_micros("event_timestamp") - F.lag(F.unix_micros("event_timestamp")).over(piece)
    marked = events.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    numbered = marked.withColumn(
        "_frag", F.sum("_new").over(piece.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    fragments = numbered.groupBy("user_id", "_day", "_frag").agg(
        F.min("event_timestamp").alias("_start"),
        F.max("event_timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("event_type") == "model_response").alias("_responses"),
        F.sum(F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE)).alias("_cost"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_start", "_day", "_frag")
    frag_gap = F.unix_micros("_start") - F.lag(F.unix_micros("_end")).over(per_user)
    stitched = fragments.withColumn("_new", F.when(frag_gap.isNull() | (frag_gap > gap_us), 1).otherwise(0))
    stitched = stitched.withColumn(
        "_sid", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    agg = stitched.groupBy("user_id", "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_responses").alias("responses"),
        F.sum("_cost").alias("_c"),
    )
    return agg.select(
        "user_id",
        "session_start",
        "session_end",
        "events",
        "responses",
        F.coalesce(round_half_up(F.col("_c").cast("double"), 4), F.lit(0.0)).alias("total_cost_usd"),
    )


def read_sessions(spark: SparkSession, lake_root: str) -> DataFrame:
    """All sessions so far; ``closed`` once the watermark has passed a session's end and the gap after it."""
    stored = read_stream_table(spark, lake_root, "activity_sessions")
    sessions = activity_sessions(spark.createDataFrame([], contract.SILVER_SCHEMA)) if stored is None else stored.drop("user_bucket")
    end = F.col("session_end") + F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    return sessions.withColumn("closed", end < _instant(stream_watermark(spark, lake_root)))


# --- Dedup within a watermark -----------------------------------------------------------------


def dedup_within_watermark(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop redelivered events by ``event_id`` within a watermark, before validation.

    Event time is the parsed event timestamp, or the arrival day when it cannot be parsed. It never
    runs ahead of the end of the arrival day, so that a wrong clock can't move the watermark past
    events still to come. State for an id is kept until the watermark passes its event time plus the
    delay. Rows without an id cannot be matched and pass through.
    """
    arrival = F.col("event_date").cast("timestamp")
    event_time = F.least(F.coalesce(parse_instant("event_timestamp"), arrival), arrival + F.expr("INTERVAL 1 DAY"))
    timed = stream.withColumn("_event_time", event_time)
    keyed = timed.where(F.col("event_id").isNotNull()).withWatermark("_event_time", delay)
    return keyed.dropDuplicatesWithinWatermark(["event_id"]).union(timed.where(F.col("event_id").isNull()))
