"""What earlier versions of the lake's tables held, and what a refresh changed in the daily tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.plans.deliveries import read_feed
from chatpulse.plans.lake import Lake
from chatpulse.sources.storage import newest_version, read_stored, stored_partitions, table_versions

#: What tells a daily table's rows apart within a day.
GOLD_KEYS = {
    "model_perf": ("model_name", "model_provider"),
    "user_activity": ("user_id",),
    "conversation_stats": (),
    "prompt_analytics": ("prompt_category",),
    "feedback_summary": ("feedback_type",),
    "feedback_categories": ("feedback_category",),
}

_KEY_COLUMNS = tuple(dict.fromkeys(c for keys in GOLD_KEYS.values() for c in keys))


def silver_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of each stored version of silver on every arrival day of the feed, zeros included.

    Returns version, event_date, silver_rows, feedback_rows and closed_rows (closed conversations).
    """
    path = Lake(lake_root).silver
    days = read_feed(spark, lake_root).select("event_date").distinct()
    of = lambda kind: F.count_if(F.col("event_type") == kind)
    reports = [spark.createDataFrame([], "version int, event_date date, silver_rows long, feedback_rows long, closed_rows long")]
    for version in table_versions(spark, path):
        rows = read_stored(spark, path, contract.SILVER_SCHEMA, version=version)
        counts = rows.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("silver_rows"),
            of("feedback").alias("feedback_rows"),
            of("conversation_closed").alias("closed_rows"),
        )
        filled = days.join(counts, "event_date", "left").na.fill(0)
        reports.append(filled.select(F.lit(version).alias("version"), *filled.columns))
    return reduce(DataFrame.unionByName, reports)


def gold_versions(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """The newest version of each daily table, to compare with later."""
    return {name: newest_version(spark, Lake(lake_root).gold(name)) for name in GOLD_KEYS}


def compare_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``change`` (added, removed or changed) and ``changed_columns`` of the rows that differ.

    Keys are unique in both tables; null equals null in keys and values.
    """
    values = [c for c in after.columns if c not in keys]
    old = before.select(F.struct(*keys).alias("_old_key"), F.struct(*values).alias("_old"))
    new = after.select(F.struct(*keys).alias("_new_key"), F.struct(*values).alias("_new"))
    same_key = reduce(lambda a, b: a & b, [F.col(f"_old_key.{k}").eqNullSafe(F.col(f"_new_key.{k}")) for k in keys])
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(values)]
    columns = F.array_compact(F.array(*differs)) if values else F.array().cast("array<string>")
    change = F.when(F.col("_old_key").isNull(), "added").when(F.col("_new_key").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, same_key, "full_outer")
        .select(F.coalesce("_new_key", "_old_key").alias("_key"), change.alias("change"), columns.alias("_columns"))
        .where("change != 'changed' OR size(_columns) > 0")
        .select("_key.*", "change", F.when(F.col("change") == "changed", F.array_join("_columns", ",")).alias("changed_columns"))
    )


def gold_changes(spark: SparkSession, lake_root: str, since: dict[str, int]) -> DataFrame:
    """The rows of the daily tables that were added, removed or changed since earlier versions.

    ``since`` comes from :func:`gold_versions`. Only days that have been written since are read. Returns
    table_name, event_date, the keys of all tables (null where a table lacks one), change and
    changed_columns (in alphabetical order).
    """
    keys = ", ".join(f"{c} string" for c in _KEY_COLUMNS)
    changes = [spark.createDataFrame([], f"table_name string, event_date date, {keys}, change string, changed_columns string")]
    for name, own in GOLD_KEYS.items():
        path = Lake(lake_root).gold(name)
        old, new = stored_partitions(spark, path, since[name]), stored_partitions(spark, path)
        written = [p for p in new if old.get(p) != new[p]]
        if not written:
            continue
        after = read_stored(spark, path, partitions=written)
        before = read_stored(spark, path, partitions=[p for p in written if p in old], version=since[name])
        if after is None and before is None:
            continue
        after = before.limit(0) if after is None else after
        before = after.limit(0) if before is None else before
        found = compare_rows(before, after, ["event_date", *own])
        lacking = [F.lit(None).cast("string").alias(c) for c in _KEY_COLUMNS if c not in own]
        changes.append(found.select(F.lit(name).alias("table_name"), *found.columns, *lacking))
    return reduce(DataFrame.unionByName, changes)
