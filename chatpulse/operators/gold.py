"""The six daily gold tables (and the latest-tier helper that feeds user activity).

Each table keeps ``event_date`` (the arrival day) in its grain, so all selected days are built
by one aggregation instead of a loop over days. Inputs are silver DataFrames; outputs have the
column order of the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import quantiles as Q
from chatpulse.functions.numeric import EXACT_SUM_TYPE, pct, round_half_up

MODEL_KEYS = ("event_date", "model_name", "model_provider")

MODEL_PERF_COLUMNS = (
    "model_name",
    "model_provider",
    "invocation_count",
    "success_count",
    "error_count",
    "timeout_count",
    "rate_limited_count",
    "avg_latency_ms",
    "p50_latency_ms",
    "p95_latency_ms",
    "p99_latency_ms",
    "avg_ttft_ms",
    "total_input_tokens",
    "total_output_tokens",
    "total_cost_usd",
    "avg_cost_usd",
    "success_rate_pct",
    "error_rate_pct",
    "event_date",
)

USER_ACTIVITY_COLUMNS = (
    "user_id",
    "login_count",
    "successful_logins",
    "total_requests",
    "total_input_tokens",
    "total_output_tokens",
    "total_cost_usd",
    "avg_latency_ms",
    "prompt_count",
    "avg_prompt_length",
    "session_count",
    "conversation_count",
    "subscription_tier",
    "event_date",
)

CONVERSATION_STATS_COLUMNS = (
    "total_conversations_started",
    "total_conversations_closed",
    "avg_turns",
    "max_turns",
    "avg_duration_seconds",
    "max_duration_seconds",
    "user_closed_pct",
    "event_date",
)

GOLD_TABLES = (
    "model_perf",
    "user_activity",
    "conversation_stats",
    "prompt_analytics",
    "feedback_summary",
    "feedback_categories",
)


def _of_type(silver: DataFrame, event_type: str) -> DataFrame:
    return silver.where(F.col("event_type") == event_type)


def model_perf(silver: DataFrame) -> DataFrame:
    """Daily volume, outcomes, latency percentiles, tokens and cost per model and provider.

    Percentiles are exact nearest-rank values (index ``floor((n - 1) q + 0.5)``). The plan
    aggregates responses to one row per (model-day, latency) carrying every partial sum, ranks
    that histogram with a running count, and finishes per model-day on the same partitioning.
    """
    status = F.col("status")
    hist = (
        _of_type(silver, "model_response")
        .groupBy(*MODEL_KEYS, F.col("total_latency_ms").alias("lat"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(status == "success").alias("ok"),
            F.count_if(status == "error").alias("err"),
            F.count_if(status == "timeout").alias("tmo"),
            F.count_if(status == "rate_limited").alias("rl"),
            F.sum("time_to_first_token_ms").alias("ttft_sum"),
            F.count("time_to_first_token_ms").alias("ttft_n"),
            F.sum("prompt_token_count").alias("in_tok"),
            F.sum("response_token_count").alias("out_tok"),
            F.sum(F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE)).alias("cost"),
            F.count("estimated_cost_usd").alias("cost_n"),
        )
    )
    ranked = Q.with_running_counts(hist, MODEL_KEYS, "lat", "n")
    lat_n = F.sum(F.when(F.col("lat").isNotNull(), F.col("n")))
    agg = ranked.groupBy(*MODEL_KEYS).agg(
        F.sum("n").alias("invocation_count"),
        F.sum("ok").alias("success_count"),
        F.sum("err").alias("error_count"),
        F.sum("tmo").alias("timeout_count"),
        F.sum("rl").alias("rate_limited_count"),
        F.try_divide(F.sum(F.col("lat") * F.col("n")).cast("double"), lat_n.cast("double")).alias("_avg_lat"),
        Q.nearest_rank("lat", 0.5).alias("_p50"),
        Q.nearest_rank("lat", 0.95).alias("_p95"),
        Q.nearest_rank("lat", 0.99).alias("_p99"),
        F.try_divide(F.sum("ttft_sum").cast("double"), F.sum("ttft_n").cast("double")).alias("_avg_ttft"),
        F.sum("in_tok").alias("total_input_tokens"),
        F.sum("out_tok").alias("total_output_tokens"),
        F.sum("cost").cast("double").alias("_cost"),
        F.try_divide(F.sum("cost").cast("double"), F.sum("cost_n").cast("double")).alias("_avg_cost"),
    )
    return agg.select(
        "model_name",
        "model_provider",
        "invocation_count",
        "success_count",
        "error_count",
        "timeout_count",
        "rate_limited_count",
        round_half_up("_avg_lat", 1).alias("avg_latency_ms"),
        round_half_up("_p50", 1).alias("p50_latency_ms"),
        round_half_up("_p95", 1).alias("p95_latency_ms"),
        round_half_up("_p99", 1).alias("p99_latency_ms"),
        round_half_up("_avg_ttft", 1).alias("avg_ttft_ms"),
        "total_input_tokens",
        "total_output_tokens",
        round_half_up("_cost", 4).alias("total_cost_usd"),
        round_half_up("_avg_cost", 6).alias("avg_cost_usd"),
        pct(F.col("success_count"), F.col("invocation_count")).alias("success_rate_pct"),
        pct(F.col("error_count"), F.col("invocation_count")).alias("error_rate_pct"),
        "event_date",
    )


def _latest_by(value: str, cond):
    """max_by over rows meeting ``cond``: greatest timestamp (nulls lowest), then greatest event_id."""
    order = F.struct(F.col("event_timestamp").isNotNull(), F.col("event_timestamp"), F.col("event_id"))
    return F.max_by(F.col(value), F.when(cond, order))


def _successful_login():
    return (F.col("event_type") == "user_login") & (F.col("login_status") == "success")


def latest_tier(silver: DataFrame) -> DataFrame:
    """Each user's tier on their last successful login of the day."""
    logins = silver.where(_successful_login() & F.col("user_id").isNotNull())
    return logins.groupBy("event_date", "user_id").agg(
        _latest_by("subscription_tier", F.lit(True)).alias("subscription_tier")
    )


def user_activity(silver: DataFrame) -> DataFrame:
    """One row per (day, user): logins, requests, tokens, cost, latency, prompts, sessions, tier.

    A single aggregation with conditional aggregates replaces a chain of left joins. A column
    group is null, not 0, when the user had no event of that kind that day.
    """
    et = F.col("event_type")
    is_login = et == "user_login"
    is_resp = et == "model_response"
    is_prompt = et == "prompt_submitted"
    is_start = et == "conversation_started"
    agg = (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(
            F.count_if(is_login).alias("_logins"),
            F.count_if(is_login & (F.col("login_status") == "success")).alias("_ok_logins"),
            F.count_if(is_resp).alias("_requests"),
            F.sum(F.when(is_resp, F.col("prompt_token_count"))).alias("total_input_tokens"),
            F.sum(F.when(is_resp, F.col("response_token_count"))).alias("total_output_tokens"),
            F.sum(F.when(is_resp, F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE))).cast("double").alias("_cost"),
            F.avg(F.when(is_resp, F.col("total_latency_ms"))).alias("_lat"),
            F.count_if(is_prompt).alias("_prompts"),
            F.avg(F.when(is_prompt, F.col("prompt_char_count"))).alias("_plen"),
            F.count_distinct("session_id").alias("_sessions"),
            F.count_if(is_start).alias("_starts"),
            _latest_by("subscription_tier", _successful_login()).alias("subscription_tier"),
        )
    )

    def nz(c: str):
        return F.when(F.col(c) > 0, F.col(c))

    has_logins = F.col("_logins") > 0
    has_resp = F.col("_requests") > 0
    return agg.select(
        "user_id",
        nz("_logins").alias("login_count"),
        F.when(has_logins, F.col("_ok_logins")).alias("successful_logins"),
        nz("_requests").alias("total_requests"),
        F.when(has_resp, F.col("total_input_tokens")).alias("total_input_tokens"),
        F.when(has_resp, F.col("total_output_tokens")).alias("total_output_tokens"),
        F.when(has_resp, round_half_up("_cost", 4)).alias("total_cost_usd"),
        F.when(has_resp, round_half_up("_lat", 1)).alias("avg_latency_ms"),
        nz("_prompts").alias("prompt_count"),
        F.when(F.col("_prompts") > 0, round_half_up("_plen", 1)).alias("avg_prompt_length"),
        nz("_sessions").alias("session_count"),
        nz("_starts").alias("conversation_count"),
        "subscription_tier",
        "event_date",
    )


def conversation_stats(silver: DataFrame, processed_days: DataFrame) -> DataFrame:
    """Exactly one row per processed day: starts, closes, turns, durations, user-closed share.

    Starts and closes are counted independently. ``processed_days`` is a one-column frame of
    ``event_date``; a day with no conversation events gets 0 counts and null averages.
    """
    et = F.col("event_type")
    is_close = et == "conversation_closed"
    stats = (
        silver.where(et.isin("conversation_started", "conversation_closed"))
        .groupBy("event_date")
        .agg(
            F.count_if(et == "conversation_started").alias("_starts"),
            F.count_if(is_close).alias("_closes"),
            F.avg(F.when(is_close, F.col("turn_count"))).alias("_turns"),
            F.max(F.when(is_close, F.col("turn_count"))).alias("max_turns"),
            F.avg(F.when(is_close, F.col("conversation_duration_seconds"))).alias("_dur"),
            F.max(F.when(is_close, F.col("conversation_duration_seconds"))).alias("max_duration_seconds"),
            F.count_if(is_close & (F.col("close_reason") == "user_closed")).alias("_user_closed"),
        )
    )
    zero = F.lit(0).cast("bigint")
    has_closes = F.coalesce(F.col("_closes"), zero) > 0
    return processed_days.join(stats, "event_date", "left").select(
        F.coalesce("_starts", zero).alias("total_conversations_started"),
        F.coalesce("_closes", zero).alias("total_conversations_closed"),
        F.when(has_closes, round_half_up("_turns", 1)).alias("avg_turns"),
        "max_turns",
        F.when(has_closes, round_half_up("_dur", 1)).alias("avg_duration_seconds"),
        "max_duration_seconds",
        F.when(has_closes, pct(F.col("_user_closed"), F.col("_closes"))).alias("user_closed_pct"),
        "event_date",
    )


def prompt_analytics(silver: DataFrame) -> DataFrame:
    """Daily prompt volume, length and tokens per prompt category."""
    agg = (
        _of_type(silver, "prompt_submitted")
        .groupBy("event_date", "prompt_category")
        .agg(
            F.count(F.lit(1)).alias("submission_count"),
            F.avg("prompt_char_count").alias("_len"),
            F.max("prompt_char_count").alias("max_prompt_length"),
            F.avg("prompt_token_count").alias("_tok"),
            F.sum("prompt_token_count").alias("total_tokens"),
        )
    )
    return agg.select(
        "prompt_category",
        "submission_count",
        round_half_up("_len", 1).alias("avg_prompt_length"),
        "max_prompt_length",
        round_half_up("_tok", 1).alias("avg_tokens"),
        "total_tokens",
        "event_date",
    )


def feedback_summary(silver: DataFrame) -> DataFrame:
    """Daily feedback count, mean rating and 1..5 rating histogram per feedback type."""
    r = F.col("rating_value")
    agg = (
        _of_type(silver, "feedback")
        .groupBy("event_date", "feedback_type")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(r).alias("_avg"),
            *[F.count_if(r == i).alias(f"rating_{i}") for i in range(1, 6)],
        )
    )
    return agg.select(
        "feedback_type",
        "count",
        round_half_up("_avg", 2).alias("avg_rating"),
        *[f"rating_{i}" for i in range(1, 6)],
        "event_date",
    )


def feedback_categories(silver: DataFrame) -> DataFrame:
    """Daily feedback count and mean rating per non-null feedback category."""
    agg = (
        _of_type(silver, "feedback")
        .where(F.col("feedback_category").isNotNull())
        .groupBy("event_date", "feedback_category")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating_value").alias("_avg"))
    )
    return agg.select("feedback_category", "count", round_half_up("_avg", 2).alias("avg_rating"), "event_date")


def build_gold(silver: DataFrame, processed_days: DataFrame) -> dict[str, DataFrame]:
    """All six gold tables for the days present in ``silver`` / ``processed_days``."""
    return {
        "model_perf": model_perf(silver),
        "user_activity": user_activity(silver),
        "conversation_stats": conversation_stats(silver, processed_days),
        "prompt_analytics": prompt_analytics(silver),
        "feedback_summary": feedback_summary(silver),
        "feedback_categories": feedback_categories(silver),
    }
