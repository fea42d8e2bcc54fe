"""Bounded-memory estimates for very large groups.

* quantiles: Spark's ``percentile_approx`` (a mergeable quantile summary) per group;
* distinct users: HyperLogLog sketches per day (``hll_sketch_agg``) that are merged across days
  with ``hll_union_agg``, so a seven-day estimate never rescans events;
* heavy users: Misra-Gries summaries. Each partition keeps at most ``k`` counters, the per-partition
  summaries are merged and reduced again, and any user's count is underestimated by at most
  ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.numeric import round_half_up
from chatpulse.sources.storage import shared_folder

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14
HEAVY_COUNTERS = 399
HEAVY_SHARE = 0.01


def approx_latency_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50 / p95 / p99 of response latency per model-day (rank error about 1/accuracy)."""
    responses = silver.where(F.col("event_type") == "model_response")
    qs = F.percentile_approx("total_latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = responses.groupBy("event_date", "model_name", "model_provider").agg(
        F.count(F.lit(1)).alias("responses"), qs.alias("_q")
    )
    return agg.select(
        "event_date",
        "model_name",
        "model_provider",
        "responses",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50_latency_ms", "p95_latency_ms", "p99_latency_ms"))],
    )


def approx_daily_active_users(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Events per day (exact) and distinct users per day and per trailing 7 days (HLL estimates)."""
    events = silver.where(F.col("user_id").isNotNull())
    daily = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    # Seven-day estimates merge the small per-day sketches: one row per (day, day within 7).
    spread = daily.select(
        F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", 6))).alias("event_date"),
        "sketch",
    )
    week = spread.groupBy("event_date").agg(F.hll_union_agg("sketch", True).alias("week"))
    return daily.join(week, "event_date", "left").select(
        "event_date",
        "events",
        F.hll_sketch_estimate("sketch").alias("approx_users"),
        F.hll_sketch_estimate("week").alias("approx_users_7d"),
    )


def _misra_gries(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Reduce weighted counters to at most ``k`` by subtracting the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts["n"].nlargest(k + 1).iloc[-1]
    reduced = counts.assign(n=counts["n"] - cut)
    return reduced[reduced["n"] > 0]


def _partition_summary(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({"user_id": pd.Series(dtype="object"), "n": pd.Series(dtype="int64")})
        events = 0
        for batch in batches:
            events += len(batch)
            batch_counts = batch["user_id"].value_counts().rename("n").reset_index()
            merged = pd.concat([summary, batch_counts]).groupby("user_id", as_index=False)["n"].sum()
            summary = _misra_gries(merged, k)
        yield summary
        yield pd.DataFrame({"user_id": [None], "n": [events]})

    return summarize


def approx_heavy_users(silver: DataFrame, k: int = HEAVY_COUNTERS, share: float = HEAVY_SHARE) -> DataFrame:
    """Users holding about ``share`` of all events or more, from merged Misra-Gries summaries.

    Every user with at least ``share + N/(k+1)`` events is reported, none with fewer than
    ``share - N/(k+1)``; the reported count is within ``N/(k+1)`` below the exact count.
    """
    users = silver.where(F.col("user_id").isNotNull()).select("user_id")
    shared_folder(silver.sparkSession)
    summaries = users.mapInPandas(_partition_summary(k), "user_id string, n long")
    # Kept, so that the events are read once; the row without a user counts all of them.
    sums = summaries.groupBy("user_id").agg(F.sum("n").alias("n")).checkpoint()
    total = F.coalesce(sums.where("user_id IS NULL").select("n").scalar(), F.lit(0))
    merged = sums.where("user_id IS NOT NULL")
    # Final reduction: subtract the (k+1)-th largest merged counter (0 when there are at most k).
    top = merged.orderBy(F.desc("n"), "user_id").limit(k + 1)
    cut_row = top.agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("m"))
    cut = F.coalesce(cut_row.select(F.when(F.col("c") > k, F.col("m"))).scalar(), F.lit(0))
    estimate = merged.select("user_id", (F.col("n") - cut).alias("approx_events"))
    threshold = F.lit(share) * total - total / F.lit(k + 1.0)
    return estimate.where((F.col("approx_events") > 0) & (F.col("approx_events") >= threshold)).select(
        "user_id",
        F.col("approx_events").cast("bigint").alias("approx_events"),
        round_half_up(F.col("approx_events") / total * F.lit(100.0), 2).alias("share_pct"),
    )
