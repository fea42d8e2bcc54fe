"""Gold-table jobs computed from the feed in ``data_dir``.

Each job aggregates the silver table of the feed (built once per feed version, see
:func:`chatpulse.plans.cleaning.clean_events_of`). The ``*_SQL`` constants give the same tables
in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import gold as G
from chatpulse.plans.cleaning import clean_events_of, with_silver
from chatpulse.sources.tables import processed_days, read_telemetry


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events_of(spark, data_dir)


def model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, outcomes, latency percentiles, tokens and cost per model."""
    return G.model_perf(_silver(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and day of activity."""
    return G.user_activity(_silver(spark, data_dir))


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One conversation statistics row per processed day."""
    bronze = read_telemetry(spark, data_dir)
    return G.conversation_stats(clean_events_of(spark, data_dir), processed_days(bronze))


def prompt_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prompt volume, length and tokens per category."""
    return G.prompt_analytics(_silver(spark, data_dir))


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feedback count, mean rating and rating histogram per type."""
    return G.feedback_summary(_silver(spark, data_dir))


def feedback_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feedback count and mean rating per category."""
    return G.feedback_categories(_silver(spark, data_dir))


def latest_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's tier on their last successful login of the day."""
    return G.latest_tier(_silver(spark, data_dir))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------


def r(expr: str, digits: int) -> str:
    """Half-up rounding in SQL, matching :func:`chatpulse.functions.numeric.round_half_up`."""
    scale = f"1e{digits}"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale})"


_NEAREST = "list_sort(list(total_latency_ms) FILTER (WHERE total_latency_ms IS NOT NULL))"


def _nearest(q: float) -> str:
    lst = _NEAREST
    return f"CAST({lst}[CAST(floor((len({lst}) - 1) * {q} + 0.5) AS BIGINT) + 1] AS DOUBLE)"


MODEL_PERF_BODY = f"""
SELECT model_name, model_provider, count(*) AS invocation_count,
  count(*) FILTER (WHERE status = 'success') AS success_count,
  count(*) FILTER (WHERE status = 'error') AS error_count,
  count(*) FILTER (WHERE status = 'timeout') AS timeout_count,
  count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited_count,
  {r("avg(total_latency_ms)", 1)} AS avg_latency_ms,
  {r(_nearest(0.5), 1)} AS p50_latency_ms,
  {r(_nearest(0.95), 1)} AS p95_latency_ms,
  {r(_nearest(0.99), 1)} AS p99_latency_ms,
  {r("avg(time_to_first_token_ms)", 1)} AS avg_ttft_ms,
  CAST(sum(prompt_token_count) AS BIGINT) AS total_input_tokens,
  CAST(sum(response_token_count) AS BIGINT) AS total_output_tokens,
  {r("CAST(sum(CAST(estimated_cost_usd AS DECIMAL(30,9))) AS DOUBLE)", 4)} AS total_cost_usd,
  {r("CAST(sum(CAST(estimated_cost_usd AS DECIMAL(30,9))) AS DOUBLE) / count(estimated_cost_usd)", 6)}
    AS avg_cost_usd,
  {r("count(*) FILTER (WHERE status = 'success') / count(*) * 100.0", 2)} AS success_rate_pct,
  {r("count(*) FILTER (WHERE status = 'error') / count(*) * 100.0", 2)} AS error_rate_pct,
  event_date
FROM silver WHERE event_type = 'model_response'
GROUP BY event_date, model_name, model_provider
"""

MODEL_PERF_SQL = with_silver(MODEL_PERF_BODY)

LATEST_TIER_BODY = """
SELECT event_date, user_id, arg_max(subscription_tier,
       (event_timestamp IS NOT NULL, event_timestamp, event_id)) AS subscription_tier
FROM silver WHERE event_type = 'user_login' AND login_status = 'success' AND user_id IS NOT NULL
GROUP BY event_date, user_id
"""

LATEST_TIER_SQL = with_silver(LATEST_TIER_BODY)

_RESPONSE = "FILTER (WHERE event_type = 'model_response')"
_PROMPT = "FILTER (WHERE event_type = 'prompt_submitted')"
_USER_COST = f"CAST(sum(CAST(estimated_cost_usd AS DECIMAL(30,9))) {_RESPONSE} AS DOUBLE)"

# A figure is null, not 0, for a user without any event of its kind that day.
USER_ACTIVITY_BODY = f"""
SELECT user_id,
  nullif(count_if(event_type = 'user_login'), 0) AS login_count,
  CASE WHEN bool_or(event_type = 'user_login')
       THEN count_if(event_type = 'user_login' AND login_status = 'success') END AS successful_logins,
  nullif(count_if(event_type = 'model_response'), 0) AS total_requests,
  CAST(sum(prompt_token_count) {_RESPONSE} AS BIGINT) AS total_input_tokens,
  CAST(sum(response_token_count) {_RESPONSE} AS BIGINT) AS total_output_tokens,
  {r(_USER_COST, 4)} AS total_cost_usd,
  {r(f"avg(total_latency_ms) {_RESPONSE}", 1)} AS avg_latency_ms,
  nullif(count_if(event_type = 'prompt_submitted'), 0) AS prompt_count,
  {r(f"avg(prompt_char_count) {_PROMPT}", 1)} AS avg_prompt_length,
  nullif(count(DISTINCT session_id), 0) AS session_count,
  nullif(count_if(event_type = 'conversation_started'), 0) AS conversation_count,
  arg_max(subscription_tier, (event_timestamp IS NOT NULL, event_timestamp, event_id))
    FILTER (WHERE event_type = 'user_login' AND login_status = 'success') AS subscription_tier,
  event_date
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id, event_date
"""

USER_ACTIVITY_SQL = with_silver(USER_ACTIVITY_BODY)

CONVERSATION_STATS_BODY = f"""
SELECT coalesce(total_conversations_started, 0) AS total_conversations_started,
       coalesce(total_conversations_closed, 0) AS total_conversations_closed,
       avg_turns, max_turns, avg_duration_seconds, max_duration_seconds, user_closed_pct,
       days.event_date
FROM (SELECT DISTINCT event_date FROM telemetry_events) days
LEFT JOIN (
  SELECT event_date,
    count(*) FILTER (WHERE event_type = 'conversation_started') AS total_conversations_started,
    count(*) FILTER (WHERE event_type = 'conversation_closed') AS total_conversations_closed,
    {r("avg(turn_count) FILTER (WHERE event_type = 'conversation_closed')", 1)} AS avg_turns,
    max(turn_count) FILTER (WHERE event_type = 'conversation_closed') AS max_turns,
    {r("avg(conversation_duration_seconds) FILTER (WHERE event_type = 'conversation_closed')", 1)}
      AS avg_duration_seconds,
    max(conversation_duration_seconds) FILTER (WHERE event_type = 'conversation_closed')
      AS max_duration_seconds,
    {r("count(*) FILTER (WHERE event_type = 'conversation_closed' AND close_reason = 'user_closed')"
       " / nullif(count(*) FILTER (WHERE event_type = 'conversation_closed'), 0) * 100.0", 2)}
      AS user_closed_pct
  FROM silver GROUP BY event_date
) s ON s.event_date = days.event_date
"""

CONVERSATION_STATS_SQL = with_silver(CONVERSATION_STATS_BODY)

PROMPT_ANALYTICS_BODY = f"""
SELECT prompt_category, count(*) AS submission_count,
  {r("avg(prompt_char_count)", 1)} AS avg_prompt_length, max(prompt_char_count) AS max_prompt_length,
  {r("avg(prompt_token_count)", 1)} AS avg_tokens, CAST(sum(prompt_token_count) AS BIGINT) AS total_tokens,
  event_date
FROM silver WHERE event_type = 'prompt_submitted' GROUP BY event_date, prompt_category
"""

PROMPT_ANALYTICS_SQL = with_silver(PROMPT_ANALYTICS_BODY)

FEEDBACK_SUMMARY_BODY = f"""
SELECT feedback_type, count(*) AS count, {r("avg(rating_value)", 2)} AS avg_rating,
  count(*) FILTER (WHERE rating_value = 1) AS rating_1,
  count(*) FILTER (WHERE rating_value = 2) AS rating_2,
  count(*) FILTER (WHERE rating_value = 3) AS rating_3,
  count(*) FILTER (WHERE rating_value = 4) AS rating_4,
  count(*) FILTER (WHERE rating_value = 5) AS rating_5,
  event_date
FROM silver WHERE event_type = 'feedback' GROUP BY event_date, feedback_type
"""

FEEDBACK_SUMMARY_SQL = with_silver(FEEDBACK_SUMMARY_BODY)

FEEDBACK_CATEGORIES_BODY = f"""
SELECT feedback_category, count(*) AS count, {r("avg(rating_value)", 2)} AS avg_rating, event_date
FROM silver WHERE event_type = 'feedback' AND feedback_category IS NOT NULL
GROUP BY event_date, feedback_category
"""

FEEDBACK_CATEGORIES_SQL = with_silver(FEEDBACK_CATEGORIES_BODY)

_GOLD_BODIES = {
    "model_perf": MODEL_PERF_BODY,
    "user_activity": USER_ACTIVITY_BODY,
    "conversation_stats": CONVERSATION_STATS_BODY,
    "prompt_analytics": PROMPT_ANALYTICS_BODY,
    "feedback_summary": FEEDBACK_SUMMARY_BODY,
    "feedback_categories": FEEDBACK_CATEGORIES_BODY,
}

# Rows per gold table and processed day (0 for a table with no rows that day).
GOLD_MANIFEST_SQL = with_silver(
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, d.event_date, coalesce(c.rows, 0) AS rows "
        f"FROM (SELECT DISTINCT event_date FROM telemetry_events) d LEFT JOIN "
        f"(SELECT event_date, count(*) AS rows FROM ({body}) GROUP BY event_date) c USING (event_date)"
        for n, body in _GOLD_BODIES.items()
    )
)
