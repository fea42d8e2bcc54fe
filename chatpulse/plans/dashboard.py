"""Dashboard queries: single-day snapshots, date-range trends and silver-level analyses.

Day parameters default to the latest arrival day of the feed (even if a table has no rows that
day; there is no fallback to an earlier day). Range parameters default to the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import analytics as A
from chatpulse.operators import gold as G
from chatpulse.plans.cleaning import CLEAN_EVENTS_SQL, clean_events_of, newest_clean_events, with_silver
from chatpulse.plans.gold import (
    CONVERSATION_STATS_BODY,
    FEEDBACK_CATEGORIES_BODY,
    FEEDBACK_SUMMARY_BODY,
    MODEL_PERF_BODY,
    PROMPT_ANALYTICS_BODY,
    USER_ACTIVITY_BODY,
    r,
)
from chatpulse.sources.storage import materialized_gold
from chatpulse.sources.tables import (
    TELEMETRY_EVENTS,
    DateLike,
    as_date,
    in_range,
    processed_days,
    read_telemetry,
    table_path,
)


def _gold_tables(spark: SparkSession, data_dir: str, *tables: str) -> tuple[list[DataFrame], list[dt.date]]:
    """Stored daily tables and the feed's days; days that changed are built first."""
    source = table_path(data_dir, TELEMETRY_EVENTS)
    build = lambda table: lambda silver, days: G.build_gold(silver, days)[table]
    stored, days = materialized_gold(spark, source, lambda: read_telemetry(spark, data_dir), {t: build(t) for t in tables})
    return [stored[t] for t in tables], days


def _gold(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, list[dt.date]]:
    (rows,), days = _gold_tables(spark, data_dir, table)
    return rows, days


def _gold_day(spark: SparkSession, data_dir: str, table: str, d: DateLike) -> tuple[DataFrame, Column]:
    """A stored daily table and the day asked for, by default the feed's latest."""
    rows, days = _gold(spark, data_dir, table)
    return rows, F.lit(as_date(d) or max(days, default=None)).cast("date")


def model_perf_day(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Model performance for one day, busiest model first."""
    return A.model_perf_day(*_gold_day(spark, data_dir, "model_perf", d))


def top_users_day(spark: SparkSession, data_dir: str, d: DateLike = None, n: int = 20) -> DataFrame:
    """The day's top n users by cost."""
    return A.top_users_day(*_gold_day(spark, data_dir, "user_activity", d), n)


def conversation_stats_day(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """The conversation statistics row of one day."""
    return A.conversation_stats_day(*_gold_day(spark, data_dir, "conversation_stats", d))


def prompt_analytics_day(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Prompt analytics for one day, busiest category first."""
    return A.prompt_analytics_day(*_gold_day(spark, data_dir, "prompt_analytics", d))


def feedback_summary_day(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Feedback summary for one day, most frequent type first."""
    return A.feedback_summary_day(*_gold_day(spark, data_dir, "feedback_summary", d))


def feedback_categories_day(spark: SparkSession, data_dir: str, d: DateLike = None) -> DataFrame:
    """Feedback per category for one day, most frequent first."""
    return A.feedback_categories_day(*_gold_day(spark, data_dir, "feedback_categories", d))


def model_perf_trend(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Model performance rows over a date range."""
    return A.model_perf_trend(_gold(spark, data_dir, "model_perf")[0], in_range(a, b))


def model_reliability(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Daily model performance rolled up per model, least reliable first."""
    return A.model_reliability(_gold(spark, data_dir, "model_perf")[0], in_range(a, b))


def top_user_days(
    spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None, n: int = 20
) -> DataFrame:
    """The n costliest user-days over a range."""
    return A.top_user_days(_gold(spark, data_dir, "user_activity")[0], in_range(a, b), n)


def feedback_trend(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Feedback summary rows over a date range."""
    return A.feedback_trend(_gold(spark, data_dir, "feedback_summary")[0], in_range(a, b))


def daily_kpis(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """One KPI row per day combining model, feedback and conversation tables."""
    tables, _ = _gold_tables(spark, data_dir, "model_perf", "feedback_summary", "conversation_stats")
    return A.daily_kpis(*tables, in_range(a, b))


def latency_heatmap(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """95th percentile latency per UTC hour and weekday."""
    silver = clean_events_of(spark, data_dir)
    return A.latency_heatmap(silver, in_range(a, b))


def feedback_by_latency(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Mean rating of responses per latency bucket."""
    silver = clean_events_of(spark, data_dir)
    return A.feedback_by_latency(silver, in_range(a, b))


def recent_events(
    spark: SparkSession, data_dir: str, event_type: str | None = None, n: int = 100, d: DateLike = None
) -> DataFrame:
    """The n newest clean events across all days (or of day ``d``), optionally of one type.

    Only the days that can hold them are read.
    """
    if d is not None:
        return A.recent_events(clean_events_of(spark, data_dir), event_type, n, F.lit(as_date(d)))
    wanted = F.lit(True) if event_type is None else F.col("event_type") == event_type
    return A.recent_events(newest_clean_events(spark, data_dir, n, wanted), event_type, n)


def recent_feedback(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n newest clean feedback events across all days."""
    return recent_events(spark, data_dir, "feedback", n)


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that have gold tables (every arrival day of the feed), ascending."""
    return A.available_dates(processed_days(read_telemetry(spark, data_dir)))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_LATEST = "(SELECT max(event_date) FROM telemetry_events)"

MODEL_PERF_DAY_SQL = with_silver(
    f"SELECT * FROM ({MODEL_PERF_BODY}) WHERE event_date = {_LATEST} "
    "ORDER BY invocation_count DESC, model_name, model_provider"
)
TOP_USERS_DAY_SQL = with_silver(
    f"SELECT * FROM ({USER_ACTIVITY_BODY}) WHERE event_date = {_LATEST} "
    "ORDER BY total_cost_usd DESC NULLS LAST, user_id LIMIT 20"
)
CONVERSATION_STATS_DAY_SQL = with_silver(f"SELECT * FROM ({CONVERSATION_STATS_BODY}) WHERE event_date = {_LATEST}")
PROMPT_ANALYTICS_DAY_SQL = with_silver(
    f"SELECT * FROM ({PROMPT_ANALYTICS_BODY}) WHERE event_date = {_LATEST} "
    "ORDER BY submission_count DESC, prompt_category"
)
FEEDBACK_SUMMARY_DAY_SQL = with_silver(
    f"SELECT * FROM ({FEEDBACK_SUMMARY_BODY}) WHERE event_date = {_LATEST} ORDER BY count DESC, feedback_type"
)
FEEDBACK_CATEGORIES_DAY_SQL = with_silver(
    f"SELECT * FROM ({FEEDBACK_CATEGORIES_BODY}) WHERE event_date = {_LATEST} "
    "ORDER BY count DESC, feedback_category"
)
MODEL_PERF_TREND_SQL = with_silver(
    f"SELECT * FROM ({MODEL_PERF_BODY}) ORDER BY event_date, model_name, invocation_count DESC, model_provider"
)
TOP_USER_DAYS_SQL = with_silver(
    f"SELECT * FROM ({USER_ACTIVITY_BODY}) ORDER BY total_cost_usd DESC NULLS LAST, event_date, user_id LIMIT 20"
)
FEEDBACK_TREND_SQL = with_silver(
    f"SELECT * FROM ({FEEDBACK_SUMMARY_BODY}) ORDER BY event_date, count DESC, feedback_type"
)

_DEC = "DECIMAL(30,9)"

MODEL_RELIABILITY_SQL = with_silver(f"""
SELECT model_name, model_provider, CAST(sum(invocation_count) AS BIGINT) AS total_invocations,
  {r(f"CAST(sum(CAST(success_rate_pct AS {_DEC})) AS DOUBLE) / count(success_rate_pct)", 1)} AS avg_success_rate,
  CAST(sum(error_count) AS BIGINT) AS total_errors, CAST(sum(timeout_count) AS BIGINT) AS total_timeouts,
  CAST(sum(rate_limited_count) AS BIGINT) AS total_rate_limited,
  {r(f"CAST(sum(CAST(avg_latency_ms AS {_DEC})) AS DOUBLE) / count(avg_latency_ms)", 0)} AS avg_latency_ms,
  {r(f"CAST(sum(CAST(p95_latency_ms AS {_DEC})) AS DOUBLE) / count(p95_latency_ms)", 0)} AS avg_p95_latency_ms,
  CAST(sum(CAST(total_cost_usd AS {_DEC})) AS DOUBLE) AS total_cost_usd
FROM ({MODEL_PERF_BODY}) GROUP BY model_name, model_provider
ORDER BY avg_success_rate, model_name, model_provider
""")

# The daily tables' rows are stacked and summed by day; days without a model response are left out.
DAILY_KPIS_SQL = with_silver(f"""
WITH stacked AS (
  SELECT event_date, invocation_count, total_cost_usd, avg_latency_ms, success_rate_pct FROM ({MODEL_PERF_BODY})
  UNION ALL BY NAME SELECT event_date, avg_rating AS rating, count AS feedback FROM ({FEEDBACK_SUMMARY_BODY})
  UNION ALL BY NAME SELECT event_date, total_conversations_started AS started FROM ({CONVERSATION_STATS_BODY})
)
SELECT event_date, CAST(sum(invocation_count) AS BIGINT) AS total_invocations,
  CAST(sum(CAST(total_cost_usd AS {_DEC})) AS DOUBLE) AS total_cost_usd,
  CAST(sum(CAST(avg_latency_ms AS {_DEC})) AS DOUBLE) / count(avg_latency_ms) AS avg_latency,
  CAST(sum(CAST(success_rate_pct AS {_DEC})) AS DOUBLE) / count(success_rate_pct) AS avg_success_rate,
  CAST(sum(CAST(rating AS {_DEC})) AS DOUBLE) / count(rating) AS avg_rating,
  CAST(sum(feedback) AS BIGINT) AS total_feedback, CAST(sum(started) AS BIGINT) AS total_conversations_started
FROM stacked GROUP BY event_date HAVING count(invocation_count) > 0 ORDER BY event_date
""")

LATENCY_HEATMAP_SQL = with_silver("""
SELECT hour, day_of_week, p95_latency, sample_count FROM (
  SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, CAST(dayofweek(event_timestamp) AS INTEGER) AS day_of_week,
         CAST(quantile_disc(total_latency_ms, 0.95) AS DOUBLE) AS p95_latency, count(*) AS sample_count
  FROM silver WHERE event_type = 'model_response' GROUP BY ALL
) ORDER BY day_of_week NULLS LAST, hour NULLS LAST
""")

FEEDBACK_BY_LATENCY_SQL = with_silver(f"""
SELECT latency_bucket, coalesce({r("avg(rating)", 2)}, 0.0) AS avg_rating, count(rating) AS sample_count,
       {r("avg(total_latency_ms)", 1)} AS avg_latency_ms
FROM (
  SELECT CASE WHEN m.total_latency_ms < 500 THEN 'Fast (<500ms)'
              WHEN m.total_latency_ms < 1500 THEN 'Medium (500ms-1.5s)' ELSE 'Slow (>1.5s)' END AS latency_bucket,
         m.total_latency_ms,
         coalesce(f.rating_value, CASE WHEN f.feedback_type = 'thumbs_up' THEN 5
                                       WHEN f.feedback_type = 'thumbs_down' THEN 1 END) AS rating
  FROM silver m LEFT JOIN silver f ON f.event_type = 'feedback' AND f.response_id = m.event_id
  WHERE m.event_type = 'model_response'
) GROUP BY latency_bucket ORDER BY avg_rating DESC, latency_bucket
""")

RECENT_EVENTS_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) ORDER BY event_timestamp DESC NULLS LAST, event_id, event_date LIMIT 100
"""
RECENT_FEEDBACK_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'feedback'
ORDER BY event_timestamp DESC NULLS LAST, event_id, event_date LIMIT 100
"""
AVAILABLE_DATES_SQL = "SELECT DISTINCT event_date FROM telemetry_events ORDER BY event_date"
