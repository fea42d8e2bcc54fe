"""The lake's write jobs: landing -> bronze -> silver -> gold, refresh, backfill and compaction.

Layout under a lake root (all Parquet, partitioned by arrival day):

* ``bronze/event_date=D/kind=T``: accepted landing documents, content kept verbatim
* ``quarantine/stage=bronze|silver/event_date=D``: rejected files and rejected events
* ``silver/event_date=D``: clean typed events, sorted by event time within the day
* ``gold/<table>/event_date=D``: the six daily tables
* ``manifest/layer=L/event_date=D``: rows per (layer, table, day), written last by every job

Every job replaces whole days in one step each (see :mod:`chatpulse.sources.storage`, which also
reads them), so a rerun or a restart after a failure yields the same tables, and days outside the run
are untouched. All selected days go through one plan; the only driver-side loop is over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.operators import cleaning as C
from chatpulse.operators import gold as G
from chatpulse.operators import landing as L
from chatpulse.sources.storage import (
    FileStore,
    day_partition,
    read_stored,
    replace_days,
    replace_partitions,
    run_folder,
    stored_partitions,
)
from chatpulse.sources.tables import DateLike, as_date, read_landing, read_landing_folder, read_telemetry

BRONZE = "bronze"
QUARANTINE = "quarantine"
SILVER = "silver"
GOLD = "gold"

MANIFEST_COLUMNS = ("layer", "table_name", "event_date", "rows")
MANIFEST_SCHEMA = "layer string, table_name string, event_date date, rows bigint"


class Lake:
    """Paths of the lake's tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def quarantine(self, stage: str) -> str:
        return f"{self.root}/quarantine/stage={stage}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    def tables(self) -> list[str]:
        """Paths of all tables."""
        gold = [self.gold(name) for name in G.GOLD_TABLES]
        return [self.bronze, self.quarantine(BRONZE), self.quarantine(SILVER), self.silver, *gold, self.manifest]


def _days_of(df: DataFrame) -> list[dt.date]:
    """Distinct arrival days of a frame (a list bounded by the calendar, not by the data)."""
    return sorted(r[0] for r in df.select("event_date").distinct().collect() if r[0] is not None)


def _select_days(df: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    return df if days is None else df.where(F.col("event_date").isin(list(days)))


def _counts(df: DataFrame | None, table: str, days: list[dt.date]) -> DataFrame:
    """Rows per day of a written table, with 0 for days that have none."""
    spark = SparkSession.getActiveSession()
    spine = spark.createDataFrame([(d,) for d in days], "event_date date")
    if df is None:
        counted = spine.withColumn("rows", F.lit(0).cast("bigint"))
    else:
        per_day = df.where(F.col("event_date").isin(days)).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
        counted = spine.join(per_day, "event_date", "left").select(
            "event_date", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
        )
    return counted.select(F.lit(table).alias("table_name"), "event_date", "rows")


def write_manifest(spark: SparkSession, lake_root: str, layers: Sequence[str], days: list[dt.date]) -> DataFrame:
    """Count the stored rows of the layers' tables on the given days, and publish the counts together.

    Jobs do this last: a day in the manifest is whole in all the layers that it lists.
    """
    lake = Lake(lake_root)
    tables = {BRONZE: {BRONZE: lake.bronze}, QUARANTINE: {QUARANTINE: lake.quarantine(BRONZE)}}
    tables |= {SILVER: {SILVER: lake.silver}, GOLD: {name: lake.gold(name) for name in G.GOLD_TABLES}}
    counts = [
        _counts(read_stored(spark, path), name, days).withColumn("layer", F.lit(layer))
        for layer in layers
        for name, path in tables[layer].items()
    ]
    # A row per table and calendar day; as values, because a later run may replace what was counted.
    counted = reduce(DataFrame.unionByName, counts).select(*MANIFEST_COLUMNS).collect()
    rows = spark.createDataFrame(counted, MANIFEST_SCHEMA)
    partitions = [f"layer={layer}/{day_partition(d)}" for layer in layers for d in days]
    replace_partitions(spark, rows.coalesce(1), lake.manifest, ("layer", "event_date"), partitions)
    return rows


# --- Landing -> bronze ------------------------------------------------------------------------

BRONZE_PARTITIONS = ("event_date", "kind")


def _with_kind(rows: DataFrame) -> DataFrame:
    """Add the event type's folder: one per known type and one for all else.

    The type itself stays a column of the files, because folder names don't keep every text.
    """
    known = F.col("event_type").isin(*contract.EVENT_TYPES)
    return rows.withColumn("kind", F.when(known, F.col("event_type")).otherwise("other"))


def ingest_landing_job(
    spark: SparkSession,
    landing: DataFrame,
    lake_root: str,
    days: Sequence[dt.date] | None = None,
    route_versions: bool = False,
    manifest: bool = True,
) -> DataFrame:
    """Classify landing files, write bronze and the bronze-stage quarantine, then the manifest.

    Returns the ingest metrics (files per day, outcome and event type). Days are those of the
    landing files (optionally limited to ``days``); a day without files is a no-op.
    """
    lake = Lake(lake_root)
    landing = _select_days(landing, days)
    classify = L.classify_with_versions if route_versions else L.classify
    classified = classify(landing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_days = _days_of(classified)
        if not run_days:
            return L.ingest_metrics(L.classify(landing))
        replace_days(spark, _with_kind(L.bronze_rows(classified)), lake.bronze, run_days, BRONZE_PARTITIONS)
        rejected = L.quarantine_records(classified).withColumn("replayed", F.lit(False))
        replace_days(spark, rejected, lake.quarantine(BRONZE), run_days)
        if manifest:
            write_manifest(spark, lake_root, (BRONZE, QUARANTINE), run_days)
        return _materialized_metrics(spark, classified)
    finally:
        classified.unpersist()


def _materialized_metrics(spark: SparkSession, classified: DataFrame) -> DataFrame:
    """Metrics are a handful of rows per day; keep them after the cached parse is released."""
    rows = L.ingest_metrics(classified).collect()
    return spark.createDataFrame(rows, "event_date date, outcome string, event_type string, files bigint")


def read_bronze_events(spark: SparkSession, lake_root: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Bronze documents as typed feed rows (fields read from each document's JSON)."""
    bronze = read_stored(spark, Lake(lake_root).bronze)
    if bronze is None:
        return spark.createDataFrame([], contract.BRONZE_SCHEMA)
    return L.typed_events(_select_days(bronze, days))


def quarantine_replay_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Replay every quarantined landing file through the current rules.

    Files that are now accepted are added to bronze, unless they are there already, and marked as
    replayed in the quarantine. Replaying again, also after a stop, changes nothing more. Returns
    event_date, file_name, first_reason, replay_outcome, event_id.
    """
    lake = Lake(lake_root)
    quarantine = read_stored(spark, lake.quarantine(BRONZE))
    if quarantine is None:
        return spark.createDataFrame(
            [], "event_date date, file_name string, first_reason string, replay_outcome string, event_id string"
        )
    rejected = quarantine.select(
        "event_date",
        F.col("original_filename").alias("file_name"),
        F.col("original_content").alias("content"),
        F.col("error_class").alias("outcome"),
    )
    written = run_folder(spark, "replay-outcomes")
    L.replay_outcomes(rejected).write.parquet(written)
    outcomes = spark.read.parquet(written)
    accepted = outcomes.where(F.col("replay_outcome") == "accepted")
    file_key = ["event_date", "file_name"]
    new_rows = L.bronze_rows(accepted.withColumnRenamed("replay_outcome", "outcome"))
    bronze = read_stored(spark, lake.bronze)
    if bronze is not None:
        new_rows = new_rows.join(bronze.select(*file_key), file_key, "left_anti")
    added = _with_kind(new_rows)
    added_days = _days_of(added)
    if added_days:
        if bronze is not None:
            added = added.unionByName(bronze.where(F.col("event_date").isin(added_days)))
        replace_days(spark, added, lake.bronze, added_days, BRONZE_PARTITIONS)

    unmarked = quarantine.where(~F.col("replayed")).withColumnRenamed("original_filename", "file_name")
    days = _days_of(unmarked.join(accepted.select(*file_key), file_key, "left_semi"))
    if days:
        now = accepted.select("event_date", F.col("file_name").alias("original_filename"), F.lit(True).alias("_now"))
        marked = quarantine.where(F.col("event_date").isin(days)).join(now, ["event_date", "original_filename"], "left")
        marked = marked.withColumn("replayed", F.col("replayed") | F.coalesce("_now", F.lit(False)))
        replace_days(spark, marked.select(*quarantine.columns), lake.quarantine(BRONZE), days)
        write_manifest(spark, lake_root, (BRONZE,), days)
    return outcomes.drop("content")


# --- Bronze -> silver -------------------------------------------------------------------------


def bronze_to_silver_job(
    spark: SparkSession,
    feed: DataFrame,
    lake_root: str,
    days: Sequence[dt.date] | None = None,
    manifest: bool = True,
) -> DataFrame:
    """Deduplicate and validate feed rows into silver; quarantine rejects; return silver metrics.

    ``feed`` has the bronze contract columns plus ``source_file``. Silver is written sorted by
    event time within each day, replacing the run's days; a given day without rows ends up empty.
    """
    lake = Lake(lake_root)
    feed = _select_days(feed, days)
    run_days = _days_of(feed) if days is None else sorted(set(days))
    metrics = C.silver_metrics(feed)
    if not run_days:
        return metrics
    with C.repeated_ids(feed) as repeated:
        replace_days(spark, C.clean_feed(feed, repeated), lake.silver, run_days, sort_within=("event_timestamp",))
        replace_days(spark, C.silver_rejects(feed, repeated), lake.quarantine(SILVER), run_days)
    if manifest:
        write_manifest(spark, lake_root, (SILVER,), run_days)
    return metrics


def read_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_stored(spark, Lake(lake_root).silver, contract.SILVER_SCHEMA)


# --- Silver -> gold ---------------------------------------------------------------------------


def silver_to_gold_job(
    spark: SparkSession, lake_root: str, days: Sequence[dt.date], layers: Sequence[str] = (GOLD,)
) -> DataFrame:
    """Build the six gold tables for the processed days; write typed empty partitions; manifest.

    Returns the manifest's rows of ``layers`` for every table and processed day.
    """
    lake = Lake(lake_root)
    run_days = sorted(set(days))
    silver = read_silver(spark, lake_root).where(F.col("event_date").isin(run_days))
    processed = spark.createDataFrame([(d,) for d in run_days], "event_date date")
    for name, table in G.build_gold(silver, processed).items():
        replace_days(spark, table, lake.gold(name), run_days, empty=table)
    return write_manifest(spark, lake_root, layers, run_days)


def read_gold(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """A stored gold table."""
    return read_stored(spark, Lake(lake_root).gold(table))


def read_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    manifest = read_stored(spark, Lake(lake_root).manifest)
    if manifest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return manifest.select(*MANIFEST_COLUMNS)


# --- End to end -------------------------------------------------------------------------------


def refresh_days(spark: SparkSession, landing: DataFrame, lake_root: str, days: Sequence[dt.date]) -> DataFrame:
    """Landing files to gold for the given days, as one job per layer; returns their manifest rows."""
    run_days = sorted(set(days))
    landing_days = _days_of(_select_days(landing, run_days))
    if not landing_days:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    ingest_landing_job(spark, landing, lake_root, landing_days, manifest=False)
    feed = read_bronze_events(spark, lake_root, landing_days)
    bronze_to_silver_job(spark, feed, lake_root, landing_days, manifest=False)
    return silver_to_gold_job(spark, lake_root, landing_days, (BRONZE, QUARANTINE, SILVER, GOLD))


COMPACTION_SCHEMA = "event_date date, rows_before bigint, rows_after bigint, same_content boolean"


def compact_days(spark: SparkSession, table_path: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite each day partition into files of about ``target_file_bytes``, keeping every row.

    Each day stays sorted by event time, and readers see its old files until the new ones are whole.
    ``same_content`` compares an order-independent fingerprint of the rows (count plus two
    independent 64-bit hash sums) before and after.
    """
    store = FileStore(spark)
    table = read_stored(spark, table_path)
    if table is None:
        return spark.createDataFrame([], COMPACTION_SCHEMA)
    b = _fingerprint(table).collect()
    folders = [f"{table_path}/{build}/{p}" for p, build in stored_partitions(spark, table_path).items()]
    size = sum(store.size(f) for f in folders if store.exists(f))
    days = [r["event_date"] for r in b]
    files = max(len(days), -(-size // target_file_bytes))
    replace_days(spark, table, table_path, days, sort_within=("event_timestamp",), num_partitions=files)
    a = {r["event_date"]: r for r in _fingerprint(read_stored(spark, table_path)).collect()}
    out = []
    for r in b:
        x = a.get(r["event_date"])
        same = x is not None and all(r[k] == x[k] for k in ("n", "h1", "h2"))
        out.append((r["event_date"], r["n"], x["n"] if x is not None else 0, same))
    return spark.createDataFrame(out, COMPACTION_SCHEMA)


def _fingerprint(df: DataFrame) -> DataFrame:
    # Hashes skip nulls, so which columns are null is hashed too.
    cols = [c for c in df.columns if c != "event_date"]
    cols.append(F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in cols]))
    return df.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


# --- Registered jobs of (spark, data_dir) -----------------------------------------------------


def _one_day(d: DateLike) -> list[dt.date] | None:
    return None if d is None else [as_date(d)]


def ingest_landing(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Land every landing file (or those of day ``d``) into a fresh lake; return the bronze rows as stored."""
    root = run_folder(spark, "ingest")
    ingest_landing_job(spark, read_landing(spark, data_dir), root, _one_day(d))
    bronze = read_stored(spark, Lake(root).bronze, "event_date date, file_name string, event_type string, event_id string, content string")
    return bronze.select("event_date", "file_name", "event_type", "event_id", "content")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every landing file into a fresh lake; return its quarantine as stored."""
    root = run_folder(spark, "landing-quarantine")
    ingest_landing_job(spark, read_landing(spark, data_dir), root, manifest=False)
    return read_stored(spark, Lake(root).quarantine(BRONZE), L.QUARANTINE_SCHEMA)


def legacy_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file, old versions under today's field names; return the upgraded documents' fields.

    Documents of an unknown version go to quarantine.
    """
    landing = read_landing(spark, data_dir)
    ingest_landing_job(spark, landing, run_folder(spark, "upgrade"), route_versions=True, manifest=False)
    return L.legacy_schema_upgrade(landing)


def bronze_to_silver(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Write silver from the delivered feed (or day ``d`` of it) into a fresh lake; return silver as stored."""
    root = run_folder(spark, "silver")
    bronze_to_silver_job(spark, read_telemetry(spark, data_dir), root, _one_day(d))
    return read_silver(spark, root).select(*contract.COLUMNS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's rejected records to a fresh lake's quarantine; return them as stored."""
    feed, path = read_telemetry(spark, data_dir), Lake(run_folder(spark, "silver-quarantine")).quarantine(SILVER)
    rejects = C.silver_rejects(feed)
    replace_days(spark, rejects, path, _days_of(feed))
    return read_stored(spark, path, rejects.schema).select(*rejects.columns)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and the six gold tables for every arrival day; return the gold manifest rows."""
    root = run_folder(spark, "gold")
    feed = read_telemetry(spark, data_dir)
    bronze_to_silver_job(spark, feed, root)
    return silver_to_gold_job(spark, root, _days_of(feed)).drop("layer")


def daily_refresh_run(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Run day ``d`` (default: the latest landing day) from landing files to gold."""
    landing = read_landing(spark, data_dir)
    day = as_date(d) or landing.select(F.max("event_date")).first()[0]
    root = run_folder(spark, "refresh")
    return refresh_days(spark, landing, root, [day])


def backfill_range(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Rebuild bronze, silver and gold for every landing day in [a, b] as one job."""
    landing = read_landing(spark, data_dir)
    lo, hi = as_date(a), as_date(b)
    days = [x for x in _days_of(landing) if (lo is None or x >= lo) and (hi is None or x <= hi)]
    root = run_folder(spark, "backfill")
    return refresh_days(spark, landing, root, days)


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver from the feed, then compact every day partition and report the check."""
    root = run_folder(spark, "compact")
    bronze_to_silver_job(spark, read_telemetry(spark, data_dir), root)
    return compact_days(spark, Lake(root).silver)


def quarantine_replay_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file, replay the quarantine twice, and return both tables as stored."""
    root = run_folder(spark, "replay")
    ingest_landing_job(spark, read_landing(spark, data_dir), root)
    quarantine_replay_job(spark, root)
    quarantine_replay_job(spark, root)
    bronze, quarantine = read_stored(spark, Lake(root).bronze), read_stored(spark, Lake(root).quarantine(BRONZE))
    document = L.envelope_fields("content")
    text = lambda *names: [F.lit(None).cast("string").alias(n) for n in names]
    accepted = bronze.select(
        F.lit(BRONZE).alias("layer"),
        "event_date",
        "file_name",
        *[document[k].alias(k) for k in ("event_id", "event_type", "event_timestamp", "schema_version")],
        *text("first_reason"),
        F.lit(None).cast("boolean").alias("replayed"),
        *text("original_content"),
    )
    rejected = quarantine.select(
        F.lit(QUARANTINE).alias("layer"),
        "event_date",
        F.col("original_filename").alias("file_name"),
        *text("event_id", "event_type", "event_timestamp", "schema_version"),
        F.col("error_class").alias("first_reason"),
        "replayed",
        "original_content",
    )
    return accepted.unionByName(rejected)


def _stored_lake(spark: SparkSession, data_dir: str, name: str) -> str:
    """Silver and gold of every arrival day in a fresh lake; returns its root."""
    root = run_folder(spark, name)
    feed = read_telemetry(spark, data_dir)
    bronze_to_silver_job(spark, feed, root)
    silver_to_gold_job(spark, root, _days_of(feed))
    return root


def silver_to_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six gold tables and return every stored row, with nulls where a table lacks a column."""
    root = _stored_lake(spark, data_dir, "gold")
    tables = []
    for name in G.GOLD_TABLES:
        stored = read_gold(spark, root, name)
        values = [c for c in stored.columns if c != "event_date"]
        tables.append(stored.select(F.lit(name).alias("table_name"), "event_date", *values))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def audit_layers(spark: SparkSession, feed: DataFrame, lake_root: str) -> DataFrame:
    """Compare the feed with stored silver, and stored silver with stored gold, day by day.

    Returns event_date, check_name, expected (from the source layer), actual (stored) and passed.
    """
    silver = read_silver(spark, lake_root)
    of = lambda kind: F.count_if(F.col("event_type") == kind)
    tokens = F.coalesce("prompt_token_count", F.lit(0)) + F.coalesce("response_token_count", F.lit(0))
    in_silver = silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        of("model_response").alias("responses"),
        F.sum(F.when(F.col("event_type") == "model_response", tokens)).alias("tokens"),
        of("model_response").alias("user_requests"),
        of("user_login").alias("logins"),
        of("conversation_started").alias("conversations"),
        of("prompt_submitted").alias("prompts"),
        of("feedback").alias("feedback"),
    )
    rejects = ("null_id_rejects", "duplicates_removed", "enum_rejects", "required_rejects")
    due = C.silver_metrics(feed).select(
        "event_date", (F.col("rows_in") - sum(F.col(c) for c in rejects)).alias("silver_rows")
    )
    in_gold = {
        "model_perf": {"responses": "invocation_count", "tokens": "total_input_tokens + total_output_tokens"},
        "user_activity": {"user_requests": "total_requests", "logins": "login_count"},
        "conversation_stats": {"conversations": "total_conversations_started"},
        "prompt_analytics": {"prompts": "submission_count"},
        "feedback_summary": {"feedback": "count"},
    }

    def long(daily: DataFrame, side: str) -> DataFrame:
        checks = [c for c in daily.columns if c != "event_date"]
        return daily.unpivot("event_date", checks, "check_name", side)

    expected = long(due, "expected").unionByName(long(in_silver.drop("silver_rows"), "expected"))
    actual = long(in_silver.select("event_date", "silver_rows"), "actual")
    for table, sums in in_gold.items():
        totals = [F.sum(F.expr(value)).alias(check) for check, value in sums.items()]
        actual = actual.unionByName(long(read_gold(spark, lake_root, table).groupBy("event_date").agg(*totals), "actual"))
    checks = ["silver_rows", *[check for sums in in_gold.values() for check in sums]]
    every = feed.select("event_date").distinct().select("event_date", F.explode(F.lit(checks)).alias("check_name"))
    keys = ["event_date", "check_name"]
    zero = F.lit(0).cast("bigint")
    return (
        every.join(expected, keys, "left")
        .join(actual, keys, "left")
        .select(*keys, F.coalesce("expected", zero).alias("expected"), F.coalesce("actual", zero).alias("actual"))
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the feed and audit what was stored."""
    return audit_layers(spark, read_telemetry(spark, data_dir), _stored_lake(spark, data_dir, "audit"))


def landing_folder_to_silver(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Take a folder of landing files through bronze and quarantine to silver; return silver as stored."""
    ingest_landing_job(spark, read_landing_folder(spark, folder), lake_root)
    bronze_to_silver_job(spark, read_bronze_events(spark, lake_root), lake_root)
    return read_silver(spark, lake_root).select(*contract.COLUMNS)


def stored_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every landing file in bronze or quarantine: its outcome, and size and SHA-256 of its bytes as stored."""
    lake = Lake(lake_root)
    bronze = read_stored(spark, lake.bronze, "event_date date, file_name string, content string")
    rejects = "event_date date, original_filename string, original_content string, error_class string"
    quarantine = read_stored(spark, lake.quarantine(BRONZE), rejects)
    of = lambda rows, name, outcome, content: rows.select(
        "event_date",
        F.col(name).alias("file_name"),
        outcome.alias("outcome"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.sha2(F.col(content).cast("binary"), 256).alias("sha256"),
    )
    accepted = of(bronze, "file_name", F.lit("accepted"), "content")
    return accepted.unionByName(of(quarantine, "original_filename", F.col("error_class"), "original_content"))


def ingest_landing_folder(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Take a folder of landing files, whatever their encoding, to bronze and quarantine; return the stored files."""
    ingest_landing_job(spark, read_landing_folder(spark, folder), lake_root)
    return stored_files(spark, lake_root)
