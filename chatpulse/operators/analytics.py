"""Dashboard queries over the gold tables and silver events.

Single-day views take a day column expression (a literal or the latest-day scalar subquery);
range views take an inclusive predicate on ``event_date``. Orderings always break ties on the
row's key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.functions import quantiles as Q
from chatpulse.functions.numeric import exact_mean, exact_sum, round_half_up
from chatpulse.functions.timecols import utc_hour, utc_weekday

RECENT_DEFAULT_LIMIT = 100
TOP_USERS_DEFAULT = 20


def model_perf_day(model_perf: DataFrame, day: Column) -> DataFrame:
    return model_perf.where(F.col("event_date") == day).orderBy(
        F.desc("invocation_count"), "model_name", "model_provider"
    )


def top_users_day(user_activity: DataFrame, day: Column, n: int = TOP_USERS_DEFAULT) -> DataFrame:
    return (
        user_activity.where(F.col("event_date") == day)
        .orderBy(F.desc_nulls_last("total_cost_usd"), "user_id")
        .limit(n)
    )


def conversation_stats_day(conversation_stats: DataFrame, day: Column) -> DataFrame:
    return conversation_stats.where(F.col("event_date") == day)


def prompt_analytics_day(prompt_analytics: DataFrame, day: Column) -> DataFrame:
    return prompt_analytics.where(F.col("event_date") == day).orderBy(
        F.desc("submission_count"), "prompt_category"
    )


def feedback_summary_day(feedback_summary: DataFrame, day: Column) -> DataFrame:
    return feedback_summary.where(F.col("event_date") == day).orderBy(F.desc("count"), "feedback_type")


def feedback_categories_day(feedback_categories: DataFrame, day: Column) -> DataFrame:
    return feedback_categories.where(F.col("event_date") == day).orderBy(F.desc("count"), "feedback_category")


def model_perf_trend(model_perf: DataFrame, window: Column) -> DataFrame:
    return model_perf.where(window).orderBy(
        "event_date", "model_name", F.desc("invocation_count"), "model_provider"
    )


def feedback_trend(feedback_summary: DataFrame, window: Column) -> DataFrame:
    return feedback_summary.where(window).orderBy("event_date", F.desc("count"), "feedback_type")


def top_user_days(user_activity: DataFrame, window: Column, n: int = TOP_USERS_DEFAULT) -> DataFrame:
    """The n costliest user-days in range; a user may appear once per day."""
    return (
        user_activity.where(window)
        .orderBy(F.desc_nulls_last("total_cost_usd"), "event_date", "user_id")
        .limit(n)
    )


def model_reliability(model_perf: DataFrame, window: Column) -> DataFrame:
    """Daily model performance rolled up per model, least reliable first.

    The averages are unweighted means of the already rounded daily values.
    """
    agg = (
        model_perf.where(window)
        .groupBy("model_name", "model_provider")
        .agg(
            F.sum("invocation_count").alias("total_invocations"),
            exact_mean("success_rate_pct").alias("_sr"),
            F.sum("error_count").alias("total_errors"),
            F.sum("timeout_count").alias("total_timeouts"),
            F.sum("rate_limited_count").alias("total_rate_limited"),
            exact_mean("avg_latency_ms").alias("_lat"),
            exact_mean("p95_latency_ms").alias("_p95"),
            exact_sum("total_cost_usd").alias("total_cost_usd"),
        )
    )
    return agg.select(
        "model_name",
        "model_provider",
        "total_invocations",
        round_half_up("_sr", 1).alias("avg_success_rate"),
        "total_errors",
        "total_timeouts",
        "total_rate_limited",
        round_half_up("_lat", 0).alias("avg_latency_ms"),
        round_half_up("_p95", 0).alias("avg_p95_latency_ms"),
        "total_cost_usd",
    ).orderBy("avg_success_rate", "model_name", "model_provider")


def daily_kpis(
    model_perf: DataFrame, feedback_summary: DataFrame, conversation_stats: DataFrame, window: Column
) -> DataFrame:
    """One KPI row per day that has model_perf rows in range.

    Each side is reduced to one row per day before the joins, so the joins are between per-day
    frames whose size is bounded by the number of days, not by the data.
    """
    mp = (
        model_perf.where(window)
        .groupBy("event_date")
        .agg(
            F.sum("invocation_count").alias("total_invocations"),
            exact_sum("total_cost_usd").alias("total_cost_usd"),
            exact_mean("avg_latency_ms").alias("avg_latency"),
            exact_mean("success_rate_pct").alias("avg_success_rate"),
        )
    )
    fb = (
        feedback_summary.where(window)
        .groupBy("event_date")
        .agg(exact_mean("avg_rating").alias("avg_rating"), F.sum("count").alias("total_feedback"))
    )
    cs = conversation_stats.where(window).select("event_date", "total_conversations_started")
    return (
        mp.join(fb, "event_date", "left")
        .join(cs, "event_date", "left")
        .select(
            "event_date",
            "total_invocations",
            "total_cost_usd",
            "avg_latency",
            "avg_success_rate",
            "avg_rating",
            "total_feedback",
            "total_conversations_started",
        )
        .orderBy("event_date")
    )


def latency_heatmap(silver: DataFrame, window: Column) -> DataFrame:
    """95th percentile response latency (discrete) per UTC hour and weekday (0 = Sunday)."""
    cells = ("hour", "day_of_week")
    hist = (
        silver.where(window & (F.col("event_type") == "model_response"))
        .select(
            utc_hour("event_timestamp").alias("hour"),
            utc_weekday("event_timestamp").alias("day_of_week"),
            F.col("total_latency_ms").alias("lat"),
        )
        .groupBy(*cells, "lat")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = Q.with_running_counts(hist, cells, "lat", "n")
    out = ranked.groupBy(*cells).agg(
        Q.discrete("lat", 0.95).cast("double").alias("p95_latency"),
        F.sum("n").alias("sample_count"),
    )
    return out.select("hour", "day_of_week", "p95_latency", "sample_count").orderBy(
        F.asc_nulls_last("day_of_week"), F.asc_nulls_last("hour")
    )


def latency_bucket(lat: Column) -> Column:
    return (
        F.when(lat < 500, F.lit("Fast (<500ms)"))
        .when(lat < 1500, F.lit("Medium (500ms-1.5s)"))
        .otherwise(F.lit("Slow (>1.5s)"))
    )


def feedback_rating() -> Column:
    """A feedback row's rating: its rating value, else 5 for thumbs up, else 1 for thumbs down."""
    ft = F.col("feedback_type")
    return F.coalesce(
        F.col("rating_value"),
        F.when(ft == "thumbs_up", F.lit(5)).when(ft == "thumbs_down", F.lit(1)),
    ).cast("bigint")


def feedback_by_latency(silver: DataFrame, window: Column) -> DataFrame:
    """Mean rating per latency bucket of the rated response.

    Equivalent to left-joining responses to their feedback rows and averaging over the joined
    rows, but feedback is first reduced to one row per response id (row count, rating sum and
    rating count). The join is then one-to-one, a response rated many times cannot blow up the
    join, and each response's latency is weighted by its number of joined rows.
    """
    in_range = silver.where(window)
    responses = in_range.where(F.col("event_type") == "model_response").select(
        F.col("event_id").alias("rid"), "total_latency_ms"
    )
    rating = feedback_rating()
    per_response = (
        in_range.where(F.col("event_type") == "feedback")
        .groupBy(F.col("response_id").alias("rid"))
        .agg(
            F.count(F.lit(1)).alias("fb_rows"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("rating_n"),
        )
    )
    joined = responses.join(per_response, "rid", "left")
    weight = F.coalesce(F.col("fb_rows"), F.lit(1))
    lat = F.col("total_latency_ms")
    agg = joined.groupBy(latency_bucket(lat).alias("latency_bucket")).agg(
        F.sum("rating_sum").alias("_rs"),
        F.coalesce(F.sum("rating_n"), F.lit(0)).alias("sample_count"),
        F.sum(F.when(lat.isNotNull(), lat * weight)).alias("_ls"),
        F.sum(F.when(lat.isNotNull(), weight)).alias("_ln"),
    )
    return agg.select(
        "latency_bucket",
        F.coalesce(
            round_half_up(F.try_divide(F.col("_rs").cast("double"), F.col("sample_count").cast("double")), 2),
            F.lit(0.0),
        ).alias("avg_rating"),
        F.col("sample_count").cast("bigint").alias("sample_count"),
        round_half_up(F.try_divide(F.col("_ls").cast("double"), F.col("_ln").cast("double")), 1).alias(
            "avg_latency_ms"
        ),
    ).orderBy(F.desc("avg_rating"), "latency_bucket")


def recent_events(
    silver: DataFrame, event_type: str | None = None, n: int = RECENT_DEFAULT_LIMIT, day: Column | None = None
) -> DataFrame:
    """The n newest clean events (instants compared, nulls last), optionally of one type or day."""
    df = silver
    if event_type is not None:
        df = df.where(F.col("event_type") == event_type)
    if day is not None:
        df = df.where(F.col("event_date") == day)
    return df.orderBy(F.desc_nulls_last("event_timestamp"), "event_id", "event_date").limit(n).select(
        *contract.COLUMNS
    )


def available_dates(processed: DataFrame) -> DataFrame:
    return processed.select("event_date").distinct().orderBy("event_date")

