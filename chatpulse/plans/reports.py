"""Report jobs over the feed in ``data_dir``, with reference SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import gold as G
from chatpulse.operators import reports as R
from chatpulse.plans.cleaning import clean_events_of, with_silver
from chatpulse.plans.gold import MODEL_PERF_BODY, r
from chatpulse.sources.tables import DateLike, as_date, in_range, read_telemetry


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events_of(spark, data_dir)


def conversation_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per conversation tying its events together across days."""
    return R.conversation_lifecycle(_silver(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per login session: user, span, activity and cost."""
    return R.session_summary(_silver(spark, data_dir))


def rolling_7day_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day volume, success rate and cost per model."""
    return R.rolling_7day_model_metrics(G.model_perf(_silver(spark, data_dir)))


def prompt_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily histogram of prompt length per category."""
    return R.prompt_length_distribution(_silver(spark, data_dir))


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login outcomes and failure reasons by device type."""
    return R.login_outcomes(_silver(spark, data_dir))


def latency_trend_slope(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Linear trend of each model's daily mean latency over a range."""
    bronze = read_telemetry(spark, data_dir)
    origin = F.lit(as_date(a)) if a is not None else bronze.select(F.min("event_date")).scalar()
    return R.latency_trend_slope(G.model_perf(clean_events_of(spark, data_dir)), in_range(a, b), origin)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per arrival day by days between event time and arrival."""
    return R.late_arrival_report(_silver(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day redelivered and conflicting records in the raw feed."""
    return R.duplicate_report(read_telemetry(spark, data_dir))


def orphan_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback pointing at a response absent from the clean data."""
    return R.orphan_feedback(_silver(spark, data_dir))


def top_users_range(
    spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None, n: int = 20
) -> DataFrame:
    """Heaviest users over a range by total cost summed across days."""
    return R.top_users_range(_silver(spark, data_dir), in_range(a, b), n)


def daily_active_users_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users overall and per tier, device type and country."""
    return R.daily_active_users_by_segment(_silver(spark, data_dir))


def server_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reliability per server and region."""
    return R.server_error_rates(_silver(spark, data_dir))


def feedback_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """User satisfaction per model."""
    return R.feedback_by_model(_silver(spark, data_dir))


def feedback_by_prompt_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback per prompt category of the rated response's latest earlier prompt."""
    return R.feedback_by_prompt_category(_silver(spark, data_dir))


def model_cost_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in cost per model."""
    return R.model_cost_day_over_day(G.model_perf(_silver(spark, data_dir)))


def latency_breakdown(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Queue, inference and first-token time per model and UTC hour."""
    return R.latency_breakdown(_silver(spark, data_dir), in_range(a, b))


def user_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history of each user's tier."""
    return R.user_tier_history(_silver(spark, data_dir))


def usage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage and cost by the user's tier of the day."""
    return R.usage_by_tier(_silver(spark, data_dir))


def usage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users, prompts and cost by the user's login country."""
    return R.usage_by_country(_silver(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str, a: DateLike = None, b: DateLike = None) -> DataFrame:
    """Events and users per weekday, hour and event type."""
    return R.hourly_traffic_profile(_silver(spark, data_dir), in_range(a, b))


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failed responses per model by status and error code."""
    return R.error_code_breakdown(_silver(spark, data_dir))


def latency_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-days whose p95 latency jumps far above the prior week."""
    return R.latency_anomaly_days(G.model_perf(_silver(spark, data_dir)))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_DEC = "DECIMAL(30,9)"
_COST = f"CAST(sum(CAST(estimated_cost_usd AS {_DEC})) AS DOUBLE)"

# Clean events with an id repeated on several days kept once, on the earliest day.
_ONCE = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_date) AS _k FROM silver)
WHERE _k = 1
"""

CONVERSATION_LIFECYCLE_SQL = with_silver(f"""
SELECT conversation_id,
  arg_min(user_id, (event_timestamp IS NULL, event_timestamp, event_id))
    FILTER (WHERE event_type = 'conversation_started') AS user_id,
  min(event_timestamp) FILTER (WHERE event_type = 'conversation_started') AS started_at,
  max(event_timestamp) FILTER (WHERE event_type = 'conversation_closed') AS closed_at,
  count(*) FILTER (WHERE event_type = 'prompt_submitted') AS prompts,
  count(*) FILTER (WHERE event_type = 'model_response') AS responses,
  count(*) FILTER (WHERE event_type = 'model_response' AND status <> 'success') AS failed_responses,
  count(*) FILTER (WHERE event_type = 'feedback') AS feedback,
  coalesce({r(_COST, 4)}, 0.0) AS total_cost_usd,
  arg_max(close_reason, (event_timestamp IS NOT NULL, event_timestamp, event_id))
    FILTER (WHERE event_type = 'conversation_closed') AS close_reason,
  arg_max(turn_count, (event_timestamp IS NOT NULL, event_timestamp, event_id))
    FILTER (WHERE event_type = 'conversation_closed') AS turn_count,
  arg_max(conversation_duration_seconds, (event_timestamp IS NOT NULL, event_timestamp, event_id))
    FILTER (WHERE event_type = 'conversation_closed') AS duration_seconds
FROM ({_ONCE}) WHERE conversation_id IS NOT NULL GROUP BY conversation_id
""")

SESSION_SUMMARY_SQL = with_silver(f"""
SELECT session_id, arg_min(user_id, (event_timestamp IS NULL, event_timestamp, event_id)) AS user_id,
  min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
  CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000) AS BIGINT)
    AS active_seconds,
  count(*) AS events, count(DISTINCT conversation_id) AS conversations,
  count(*) FILTER (WHERE event_type = 'prompt_submitted') AS prompts,
  count(*) FILTER (WHERE event_type = 'model_response') AS responses,
  coalesce({r(_COST, 4)}, 0.0) AS total_cost_usd
FROM ({_ONCE}) WHERE session_id IS NOT NULL GROUP BY session_id
""")

ROLLING_7DAY_MODEL_METRICS_SQL = with_silver(f"""
SELECT a.event_date, a.model_name, a.model_provider,
  CAST(sum(b.invocation_count) AS BIGINT) AS invocations_7d, CAST(sum(b.success_count) AS BIGINT) AS successes_7d,
  {r("sum(b.success_count) / sum(b.invocation_count) * 100.0", 2)} AS success_rate_7d,
  {r(f"CAST(sum(CAST(b.total_cost_usd AS {_DEC})) AS DOUBLE)", 4)} AS cost_7d,
  count(*) AS days_7d
FROM ({MODEL_PERF_BODY}) a JOIN ({MODEL_PERF_BODY}) b
  ON a.model_name = b.model_name AND a.model_provider = b.model_provider
 AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.event_date, a.model_name, a.model_provider
""")

PROMPT_LENGTH_DISTRIBUTION_SQL = with_silver("""
SELECT event_date, prompt_category,
  CASE WHEN prompt_char_count < 100 THEN '<100' WHEN prompt_char_count <= 499 THEN '100-499'
       WHEN prompt_char_count <= 1999 THEN '500-1999' WHEN prompt_char_count <= 9999 THEN '2000-9999'
       WHEN prompt_char_count >= 10000 THEN '>=10000' END AS length_bucket,
  count(*) AS prompts, CAST(sum(prompt_token_count) AS BIGINT) AS total_tokens
FROM silver WHERE event_type = 'prompt_submitted' GROUP BY ALL
""")

LOGIN_OUTCOMES_SQL = with_silver(f"""
SELECT event_date, device_type, login_status, failure_reason, logins, users,
  {r("logins / sum(logins) OVER (PARTITION BY event_date, device_type) * 100.0", 2)} AS share_pct
FROM (SELECT event_date, device_type, login_status, failure_reason, count(*) AS logins,
             count(DISTINCT user_id) AS users
      FROM silver WHERE event_type = 'user_login' GROUP BY ALL)
""")

LATENCY_TREND_SLOPE_SQL = with_silver(f"""
SELECT model_name, model_provider, count(*) AS days,
  CASE WHEN count(*) >= 2 THEN regr_slope(avg_latency_ms,
       CAST(event_date - (SELECT min(event_date) FROM telemetry_events) AS DOUBLE)) END AS slope_ms_per_day,
  arg_min(avg_latency_ms, event_date) AS first_avg_latency_ms,
  arg_max(avg_latency_ms, event_date) AS last_avg_latency_ms
FROM ({MODEL_PERF_BODY}) GROUP BY model_name, model_provider
""")

LATE_ARRIVAL_REPORT_SQL = with_silver("""
SELECT event_date, CAST(event_date - CAST(event_timestamp AS DATE) AS INTEGER) AS days_late, count(*) AS events
FROM silver GROUP BY ALL
""")

DUPLICATE_REPORT_SQL = """
WITH days AS (
  SELECT event_date, count(*) AS records, count(*) FILTER (WHERE event_id IS NULL) AS null_ids
  FROM telemetry_events GROUP BY event_date
), dr AS (
  SELECT event_date, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM telemetry_events) GROUP BY event_date
), per_id AS (
  SELECT event_date, event_id, count(*) AS versions FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM telemetry_events WHERE event_id IS NOT NULL
  ) GROUP BY event_date, event_id
), ids AS (
  SELECT p.event_date, count(*) AS ids, count(*) FILTER (WHERE versions >= 2) AS conflicting_ids,
         count(*) FILTER (WHERE f.first_date < p.event_date) AS repeated_from_earlier_day
  FROM per_id p JOIN (SELECT event_id, min(event_date) AS first_date FROM per_id GROUP BY event_id) f
    USING (event_id)
  GROUP BY p.event_date
)
SELECT days.event_date, records, distinct_records, null_ids, coalesce(ids, 0) AS ids,
       coalesce(conflicting_ids, 0) AS conflicting_ids,
       coalesce(repeated_from_earlier_day, 0) AS repeated_from_earlier_day
FROM days LEFT JOIN dr USING (event_date) LEFT JOIN ids USING (event_date)
"""

ORPHAN_FEEDBACK_SQL = with_silver("""
SELECT event_date, event_id, response_id, user_id FROM silver f
WHERE event_type = 'feedback'
  AND NOT EXISTS (SELECT 1 FROM silver m WHERE m.event_type = 'model_response' AND m.event_id = f.response_id)
""")

TOP_USERS_RANGE_SQL = with_silver(f"""
SELECT user_id, count(*) AS requests, CAST(sum(prompt_token_count) AS BIGINT) AS total_input_tokens,
  CAST(sum(response_token_count) AS BIGINT) AS total_output_tokens, {r(_COST, 4)} AS total_cost_usd,
  count(DISTINCT event_date) AS active_days
FROM silver WHERE event_type = 'model_response' AND user_id IS NOT NULL
GROUP BY user_id ORDER BY total_cost_usd DESC NULLS LAST, user_id LIMIT 20
""")

DAILY_ACTIVE_USERS_BY_SEGMENT_SQL = with_silver("""
WITH l AS (SELECT * FROM silver WHERE event_type = 'user_login' AND login_status = 'success' AND user_id IS NOT NULL)
SELECT event_date, 'all' AS grouping_level, CAST(NULL AS VARCHAR) AS segment, count(DISTINCT user_id) AS active_users
FROM l GROUP BY event_date
UNION ALL SELECT event_date, 'subscription_tier', subscription_tier, count(DISTINCT user_id) FROM l GROUP BY ALL
UNION ALL SELECT event_date, 'device_type', device_type, count(DISTINCT user_id) FROM l GROUP BY ALL
UNION ALL SELECT event_date, 'country_code', country_code, count(DISTINCT user_id) FROM l GROUP BY ALL
""")

SERVER_ERROR_RATES_SQL = with_silver(f"""
SELECT event_date, server_region, server_id, count(*) AS invocations,
  count(*) FILTER (WHERE status = 'error') AS error_count,
  count(*) FILTER (WHERE status = 'timeout') AS timeout_count,
  count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited_count,
  {r("(count(*) - count(*) FILTER (WHERE status = 'success')) / count(*) * 100.0", 2)} AS failure_rate_pct,
  {r("count(*) FILTER (WHERE status = 'error') / count(*) * 100.0", 2)} AS error_rate_pct,
  {r("avg(total_latency_ms)", 1)} AS avg_latency_ms
FROM silver WHERE event_type = 'model_response' GROUP BY ALL
""")

_RATING = ("coalesce(f.rating_value, CASE WHEN f.feedback_type = 'thumbs_up' THEN 5 "
           "WHEN f.feedback_type = 'thumbs_down' THEN 1 END)")

FEEDBACK_BY_MODEL_SQL = with_silver(f"""
SELECT m.model_name, m.model_provider, count(*) AS feedback_count, count({_RATING}) AS rated_count,
  {r(f"avg({_RATING})", 2)} AS avg_rating,
  count(*) FILTER (WHERE f.feedback_type = 'thumbs_up') AS thumbs_up,
  count(*) FILTER (WHERE f.feedback_type = 'thumbs_down') AS thumbs_down,
  count(*) FILTER (WHERE f.feedback_type = 'report') AS reports
FROM silver f JOIN (SELECT * FROM ({_ONCE}) WHERE event_type = 'model_response') m ON f.response_id = m.event_id
WHERE f.event_type = 'feedback'
GROUP BY m.model_name, m.model_provider
""")

FEEDBACK_BY_PROMPT_CATEGORY_SQL = with_silver(f"""
WITH m AS (SELECT * FROM ({_ONCE}) WHERE event_type = 'model_response'),
cat AS (
  SELECT m.event_id, (SELECT arg_max(p.prompt_category, (p.event_timestamp, p.event_id)) FROM silver p
                      WHERE p.event_type = 'prompt_submitted' AND p.conversation_id = m.conversation_id
                        AND p.event_timestamp <= m.event_timestamp) AS prompt_category
  FROM m
)
SELECT cat.prompt_category, count(*) AS feedback_count, count({_RATING}) AS rated_count,
  {r(f"avg({_RATING})", 2)} AS avg_rating,
  count(*) FILTER (WHERE f.feedback_type IN ('thumbs_down', 'report') OR f.rating_value <= 2) AS negative_count
FROM silver f JOIN cat ON f.response_id = cat.event_id
WHERE f.event_type = 'feedback'
GROUP BY cat.prompt_category
""")

MODEL_COST_DAY_OVER_DAY_SQL = with_silver(f"""
WITH mp AS ({MODEL_PERF_BODY})
SELECT a.event_date, a.model_name, a.model_provider, a.total_cost_usd, a.invocation_count,
  b.total_cost_usd AS prev_cost_usd,
  {r("a.total_cost_usd - b.total_cost_usd", 4)} AS cost_change_usd,
  CASE WHEN b.total_cost_usd <> 0 THEN
    {r("(a.total_cost_usd - b.total_cost_usd) / b.total_cost_usd * 100.0", 2)} END AS cost_change_pct
FROM mp a LEFT JOIN mp b ON a.model_name = b.model_name AND a.model_provider = b.model_provider
 AND b.event_date = a.event_date - 1
""")

LATENCY_BREAKDOWN_SQL = with_silver(f"""
SELECT model_name, CAST(hour(event_timestamp) AS INTEGER) AS hour, count(*) AS responses,
  {r("avg(total_latency_ms)", 1)} AS avg_total_ms, {r("avg(queue_wait_ms)", 1)} AS avg_queue_ms,
  {r("avg(inference_latency_ms)", 1)} AS avg_inference_ms, {r("avg(time_to_first_token_ms)", 1)} AS avg_ttft_ms,
  {r("sum(queue_wait_ms) FILTER (WHERE queue_wait_ms IS NOT NULL AND total_latency_ms IS NOT NULL) / "
     "sum(total_latency_ms) FILTER (WHERE queue_wait_ms IS NOT NULL AND total_latency_ms IS NOT NULL) * 100.0", 2)}
    AS queue_share_pct
FROM silver WHERE event_type = 'model_response' AND event_timestamp IS NOT NULL GROUP BY ALL
""")

USER_TIER_HISTORY_SQL = with_silver(f"""
WITH l AS (
  SELECT user_id, event_timestamp, event_id, subscription_tier,
    CASE WHEN lag(subscription_tier) OVER w IS NOT DISTINCT FROM subscription_tier
         AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_version
  FROM ({_ONCE}) WHERE event_type = 'user_login' AND login_status = 'success'
    AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
), v AS (
  SELECT *, CAST(sum(new_version) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id
                                        ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM l
), g AS (
  SELECT user_id, version, arg_min(subscription_tier, (event_timestamp, event_id)) AS subscription_tier,
         min(event_timestamp) AS valid_from, count(*) AS logins FROM v GROUP BY user_id, version
)
SELECT user_id, version, subscription_tier, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) IS NULL AS is_current, logins
FROM g
""")


def _usage_sql(attribute: str, with_feedback: bool) -> str:
    feedback = ", CAST(sum(f) AS BIGINT) AS feedback" if with_feedback else ""
    return with_silver(f"""
WITH u AS (
  SELECT event_date, user_id,
    arg_max({attribute}, (event_timestamp IS NOT NULL, event_timestamp, event_id))
      FILTER (WHERE event_type = 'user_login' AND login_status = 'success') AS {attribute},
    count(*) FILTER (WHERE event_type = 'prompt_submitted') AS p,
    count(*) FILTER (WHERE event_type = 'model_response') AS q,
    sum(CAST(estimated_cost_usd AS {_DEC})) FILTER (WHERE event_type = 'model_response') AS c,
    count(*) FILTER (WHERE event_type = 'feedback') AS f
  FROM silver WHERE user_id IS NOT NULL GROUP BY event_date, user_id
)
SELECT event_date, {attribute}, count(*) AS users, CAST(sum(p) AS BIGINT) AS prompts,
  CAST(sum(q) AS BIGINT) AS requests, coalesce({r("CAST(sum(c) AS DOUBLE)", 4)}, 0.0) AS total_cost_usd{feedback}
FROM u GROUP BY event_date, {attribute}
""")


USAGE_BY_TIER_SQL = _usage_sql("subscription_tier", True)
USAGE_BY_COUNTRY_SQL = _usage_sql("country_code", False)

HOURLY_TRAFFIC_PROFILE_SQL = with_silver("""
SELECT CAST(dayofweek(event_timestamp) AS INTEGER) AS day_of_week, CAST(hour(event_timestamp) AS INTEGER) AS hour,
  event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
""")

ERROR_CODE_BREAKDOWN_SQL = with_silver(f"""
SELECT event_date, model_name, status, error_code, failures, share_pct FROM (
  SELECT event_date, model_name, status, error_code, count(*) AS failures,
    {r("count(*) / sum(count(*)) OVER (PARTITION BY event_date, model_name) * 100.0", 2)} AS share_pct
  FROM silver WHERE event_type = 'model_response' GROUP BY event_date, model_name, status, error_code
) WHERE status <> 'success'
""")

LATENCY_ANOMALY_DAYS_SQL = with_silver(f"""
WITH mp AS ({MODEL_PERF_BODY}), s AS (
  SELECT a.event_date, a.model_name, a.model_provider, a.p95_latency_ms,
    count(b.p95_latency_ms) AS n, avg(b.p95_latency_ms) AS baseline_mean, stddev_pop(b.p95_latency_ms) AS baseline_sd
  FROM mp a JOIN mp b ON a.model_name = b.model_name AND a.model_provider = b.model_provider
   AND b.event_date BETWEEN a.event_date - 7 AND a.event_date - 1
  GROUP BY ALL
)
SELECT event_date, model_name, model_provider, p95_latency_ms, baseline_mean, baseline_sd,
  CASE WHEN baseline_sd <> 0 THEN (p95_latency_ms - baseline_mean) / baseline_sd END AS z_score
FROM s WHERE n >= 3 AND p95_latency_ms > baseline_mean + 3 * baseline_sd
""")

