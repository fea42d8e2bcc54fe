"""Registered streaming jobs of ``(spark, data_dir)``: consume ``telemetry_events`` as a stream.

Each job consumes everything available and returns the resulting table as stored. Given a
``lake_root``, it keeps its table and its progress there, and a later call takes only what has arrived
since. Otherwise it starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse import contract
from chatpulse.operators import gold as G
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import TELEMETRY_EVENTS, table_path
from chatpulse.streaming import feed as S


#: Every batch rebuilds the days it touches, so batches take many files.
FILES_PER_BATCH = 1000


def _telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The table may be a file or a folder; Spark streams a single file only if a pattern names it.
    path = table_path(data_dir, TELEMETRY_EVENTS)
    return S.feed_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files=FILES_PER_BATCH)


def _job_folder(spark: SparkSession, lake_root: str | None, job: str) -> str:
    return run_folder(spark, job) if lake_root is None else f"{lake_root.rstrip('/')}/{job}"


def stream_ingest_events(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stream the feed into bronze and silver; return the final silver rows."""
    root = _job_folder(spark, lake_root, "stream-ingest")
    S.run_refresh_stream(spark, _telemetry_stream(spark, data_dir), root, query_name="ingest")
    return S.read_stream_silver(spark, root)


def stream_model_perf_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep model_perf current while the feed streams in; return the stored table."""
    root = _job_folder(spark, lake_root, "stream-model-perf")
    S.run_refresh_stream(
        spark, _telemetry_stream(spark, data_dir), root, {"model_perf": G.model_perf}, query_name="model_perf"
    )
    stored = S.read_stream_table(spark, root, "model_perf")
    if stored is None:
        return G.model_perf(spark.createDataFrame([], contract.SILVER_SCHEMA))
    return stored.select(*G.MODEL_PERF_COLUMNS)


def stream_hourly_model_windows(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hourly windows per model maintained from the stream; return the windows."""
    root = _job_folder(spark, lake_root, "stream-hourly")
    S.run_refresh_stream(
        spark, _telemetry_stream(spark, data_dir), root, {"hourly_partials": S.hourly_partials}, query_name="hourly"
    )
    return S.read_hourly_windows(spark, root).drop("final")


def stream_session_windows(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Per-user activity sessions maintained from the stream; return the sessions."""
    root = _job_folder(spark, lake_root, "stream-sessions")
    S.run_refresh_stream(spark, _telemetry_stream(spark, data_dir), root, query_name="sessions", with_sessions=True)
    return S.read_sessions(spark, root).drop("closed")


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Drop redelivered events by id within a watermark; return the surviving feed rows."""
    root = _job_folder(spark, lake_root, "stream-dedup")
    deduped = S.dedup_within_watermark(_telemetry_stream(spark, data_dir))
    query = (
        deduped.drop("_event_time")
        .writeStream.format("parquet")
        .option("path", f"{root}/deduped")
        .option("checkpointLocation", f"{root}/_checkpoints/dedup")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(contract.BRONZE_SCHEMA).parquet(f"{root}/deduped")
