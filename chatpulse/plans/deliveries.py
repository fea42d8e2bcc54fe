"""Feed deliveries kept in the lake: refresh of changed days, import of old files, erasure of a user.

``feed/event_date=D/delivery=N`` holds every delivered record as it came. ``arrivals/delivery=N``
lists the days of a delivery, written once all its records are stored; ``refreshed/delivery=N`` says
that silver and gold hold it. A job stopped at any point is run again and gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse import contract
from chatpulse.operators import gold as G
from chatpulse.plans import lake as K
from chatpulse.sources.storage import (
    FileStore,
    day_partition,
    read_stored,
    remove_replaced,
    replace_partitions,
    replaced_folders,
    run_folder,
    stored_partitions,
)
from chatpulse.sources.tables import read_feed_files, read_telemetry

FEED_PARTITIONS = ("event_date", "delivery")

_FEED_SCHEMA = T.StructType([*contract.BRONZE_SCHEMA.fields, T.StructField("delivery", T.StringType())])


def _feed_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/feed"


def read_feed(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored record with the delivery that brought it."""
    return read_stored(spark, _feed_path(lake_root), _FEED_SCHEMA).select(*_FEED_SCHEMA.names)


def store_delivery(spark: SparkSession, records: DataFrame, lake_root: str, delivery: str) -> None:
    """Keep a delivery's records by arrival day; storing the same delivery again changes nothing."""
    rows = records.withColumn("delivery", F.lit(delivery))
    replace_partitions(spark, rows, _feed_path(lake_root), FEED_PARTITIONS)
    days = records.select("event_date").distinct()
    days.write.mode("overwrite").parquet(f"{lake_root}/arrivals/delivery={delivery}")


def refresh_changed_days(spark: SparkSession, lake_root: str) -> list[dt.date]:
    """Rebuild silver and gold for the days that new deliveries brought records for; return them."""
    store = FileStore(spark)
    complete = lambda table: {
        d for d in store.list_dirs(f"{lake_root}/{table}") if store.exists(f"{lake_root}/{table}/{d}/_SUCCESS")
    }
    new = sorted(complete("arrivals") - complete("refreshed"))
    if not new:
        return []
    arrived = spark.read.schema("event_date date").parquet(*[f"{lake_root}/arrivals/{d}" for d in new])
    days = K._days_of(arrived)
    rebuild_days(spark, read_feed(spark, lake_root), lake_root, days)
    for d in new:
        spark.createDataFrame([(x,) for x in days], "event_date date").coalesce(1).write.mode("overwrite").parquet(
            f"{lake_root}/refreshed/{d}"
        )
    return days


def rebuild_days(spark: SparkSession, feed: DataFrame, lake_root: str, days: list[dt.date]) -> None:
    """Silver, its quarantine and the six gold tables of ``days`` from the given records."""
    K.bronze_to_silver_job(spark, feed.select(*contract.BRONZE_COLUMNS), lake_root, days)
    K.silver_to_gold_job(spark, lake_root, days)


def take_delivery(spark: SparkSession, records: DataFrame, lake_root: str, delivery: str) -> DataFrame:
    """Store a delivery, rebuild the days it touches, and report every day of the lake.

    Returns event_date, rebuilt, silver_rows_before, silver_rows and feedback (from stored gold).
    """
    per_day = lambda name: K.read_silver(spark, lake_root).groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    # A row per calendar day, fetched now because the refresh replaces the files behind it.
    before = spark.createDataFrame(per_day("silver_rows_before").collect(), "event_date date, silver_rows_before bigint")
    store_delivery(spark, records, lake_root, delivery)
    rebuilt = refresh_changed_days(spark, lake_root)
    feedback = K.read_gold(spark, lake_root, "feedback_summary").groupBy("event_date").agg(F.sum("count").alias("feedback"))
    days = read_feed(spark, lake_root).select("event_date").distinct()
    joined = reduce(
        lambda left, right: left.join(right, "event_date", "left"), [before, per_day("silver_rows"), feedback], days
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "event_date",
        F.col("event_date").isin(rebuilt).alias("rebuilt"),
        *[F.coalesce(c, zero).alias(c) for c in ("silver_rows_before", "silver_rows", "feedback")],
    )


def import_feed_history(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Load a folder of Parquet and JSON Lines files with differing columns; return the stored records."""
    store_delivery(spark, read_feed_files(spark, folder), lake_root, "history")
    return read_feed(spark, lake_root).select(*contract.BRONZE_COLUMNS)


# --- Erasure ----------------------------------------------------------------------------------

LINKS = ("event_id", "session_id", "conversation_id")


def _shared_ids(feed: DataFrame, user_id: str) -> dict[str, DataFrame]:
    """Of each kind of link, the user's ids that records without a user have too."""
    own, ownerless = feed.where(F.col("user_id") == user_id), feed.where(F.col("user_id").isNull())
    return {link: own.select(link).join(ownerless.select(link), link, "left_semi").distinct() for link in LINKS}


def _remaining(feed: DataFrame, user_id: str, shared: dict[str, DataFrame]) -> DataFrame:
    """Records but the user's own and those without a user that have one of the shared ids."""
    ownerless = feed.where(F.col("user_id").isNull())
    for link, ids in shared.items():
        ownerless = ownerless.join(ids, link, "left_anti")
    return feed.where(F.col("user_id") != user_id).unionByName(ownerless)


def _stored_rows(spark: SparkSession, lake_root: str, days: list[dt.date]) -> list[tuple]:
    """Rows of each stored table on each day: nine tables times the calendar."""
    lake = K.Lake(lake_root)
    tables = [("bronze", "bronze", read_feed(spark, lake_root)), ("silver", "silver", K.read_silver(spark, lake_root))]
    tables.append(("quarantine", "quarantine", read_stored(spark, lake.quarantine(K.SILVER))))
    tables += [("gold", name, K.read_gold(spark, lake_root, name)) for name in G.GOLD_TABLES]
    counts = [K._counts(df, name, days).withColumn("layer", F.lit(layer)) for layer, name, df in tables]
    rows = reduce(DataFrame.unionByName, counts).select("layer", "table_name", "event_date", "rows").collect()
    return [tuple(r) for r in rows]


def _replace_feed_days(spark: SparkSession, rows: DataFrame, lake_root: str, days: list[dt.date]) -> None:
    path, changed = _feed_path(lake_root), {day_partition(d) for d in days}
    partitions = [p for p in stored_partitions(spark, path) if p.split("/")[0] in changed]
    replace_partitions(spark, rows, path, FEED_PARTITIONS, partitions)


def _tables(lake_root: str) -> list[str]:
    return [_feed_path(lake_root), *K.Lake(lake_root).tables()]


def replaced_versions(spark: SparkSession, lake_root: str) -> list[str]:
    """Folders of the lake that no table reads any more; after an erasure they still hold its records."""
    return [folder for table in _tables(lake_root) for folder in replaced_folders(spark, table)]


def erase_user(spark: SparkSession, lake_root: str, user_id: str) -> DataFrame:
    """Erase a user's records from every layer and rebuild the days that held any.

    Records without a user go too if they share an event, session or conversation id with the user.
    Derived tables are rebuilt first and the feed is replaced last, in one step, so that after a stop it still
    tells what is left to erase. No table shows the records then; to finish, delete the folders that
    :func:`replaced_versions` lists, once no job uses them. Returns the rows of each table and day before
    and after.
    """
    feed = read_feed(spark, lake_root)
    days = K._days_of(feed)
    before = _stored_rows(spark, lake_root, days)
    shared = {link: ids.persist(StorageLevel.MEMORY_AND_DISK) for link, ids in _shared_ids(feed, user_id).items()}
    try:
        remaining = _remaining(feed, user_id, shared)
        left = {r["event_date"]: r["count"] for r in remaining.groupBy("event_date").count().collect()}
        changed = [day for _, table, day, rows in before if table == "bronze" and rows != left.get(day, 0)]
        if changed:
            rebuild_days(spark, remaining, lake_root, changed)
            _replace_feed_days(spark, remaining.where(F.col("event_date").isin(changed)), lake_root, changed)
    finally:
        for ids in shared.values():
            ids.unpersist()
    after = {r[:3]: r[3] for r in _stored_rows(spark, lake_root, days)}
    return spark.createDataFrame(
        [(*r, after[r[:3]]) for r in before],
        "layer string, table_name string, event_date date, rows_before bigint, rows_after bigint",
    )


def user_erasure(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Build a lake from the feed and erase one user, by default the one with most records."""
    root = run_folder(spark, "erasure")
    feed = read_telemetry(spark, data_dir)
    store_delivery(spark, feed, root, "all")
    refresh_changed_days(spark, root)
    if user_id is None:
        users = feed.where("user_id IS NOT NULL").groupBy("user_id").count()
        user_id = users.orderBy(F.desc("count"), "user_id").first()["user_id"]
    report = erase_user(spark, root, user_id)
    # This run made the whole lake, so it can also remove the replaced files.
    for table in _tables(root):
        remove_replaced(spark, table, keep=1)
    return report
