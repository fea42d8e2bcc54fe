"""Jobs on returning users, conversation turns and server load, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import behaviour as B
from chatpulse.plans.cleaning import clean_events_of, with_silver
from chatpulse.sources.tables import read_telemetry


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do users come back: activity of each first-login cohort on every later day."""
    last_day = read_telemetry(spark, data_dir).select(F.max("event_date")).scalar()
    return B.user_retention_cohorts(clean_events_of(spark, data_dir), last_day)


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model response with its turn, the prompt it answers and its feedback."""
    return B.conversation_turns(clean_events_of(spark, data_dir))


def server_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many responses each server handles at once, hour by hour, beside waits and latency."""
    return B.server_load_by_hour(clean_events_of(spark, data_dir))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations whose events break the order of start, prompts, responses and feedback, and close."""
    return B.lifecycle_violations(clean_events_of(spark, data_dir))


USER_RETENTION_COHORTS_SQL = with_silver("""
WITH logins AS (
  SELECT DISTINCT user_id, event_date FROM silver WHERE event_type = 'user_login' AND login_status = 'success'),
firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM logins GROUP BY user_id),
spans AS (
  SELECT cohort_date, count(*) AS cohort_users,
         unnest(range(0, date_diff('day', cohort_date, (SELECT max(event_date) FROM telemetry_events)) + 1)) AS n
  FROM firsts GROUP BY cohort_date),
visits AS (SELECT cohort_date, event_date, count(*) AS users FROM firsts JOIN logins USING (user_id) GROUP BY ALL)
SELECT s.cohort_date, s.n::INTEGER AS days_since, cohort_users, coalesce(users, 0) AS active_users,
       coalesce(users, 0) / cohort_users AS retention_rate
FROM spans s LEFT JOIN visits v ON v.cohort_date = s.cohort_date AND v.event_date = s.cohort_date + s.n::INTEGER
""")

EARLIEST = """once AS (
  SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_date) = 1)"""

CONVERSATION_TURNS_SQL = with_silver(f"""
WITH {EARLIEST},
r AS (
  SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY event_timestamp NULLS LAST, event_id) AS turn
  FROM once WHERE event_type = 'model_response'),
p AS (
  SELECT r.event_id, max(struct_pack(t := p.event_timestamp, id := p.event_id, c := p.prompt_category)) AS best
  FROM r JOIN once p ON p.event_type = 'prompt_submitted' AND p.conversation_id = r.conversation_id
                    AND p.event_timestamp <= r.event_timestamp
  GROUP BY r.event_id),
f AS (
  SELECT response_id, count(*) AS n,
         avg(coalesce(rating_value, CASE feedback_type WHEN 'thumbs_up' THEN 5 WHEN 'thumbs_down' THEN 1 END)) AS a
  FROM once WHERE event_type = 'feedback' GROUP BY response_id)
SELECT r.event_id, r.conversation_id, r.turn, p.best.id AS prompt_event_id, p.best.c AS prompt_category,
       r.model_name, r.status, r.total_latency_ms, r.estimated_cost_usd,
       coalesce(f.n, 0) AS feedback_count, f.a AS avg_rating
FROM r LEFT JOIN p ON p.event_id = r.event_id LEFT JOIN f ON f.response_id = r.event_id
""")

SERVER_LOAD_BY_HOUR_SQL = with_silver(f"""
WITH {EARLIEST},
r AS (
  SELECT server_id, queue_wait_ms, total_latency_ms, epoch_us(event_timestamp) AS e,
         epoch_us(event_timestamp) - total_latency_ms * 1000 AS s
  FROM once
  WHERE event_type = 'model_response' AND server_id IS NOT NULL AND event_timestamp IS NOT NULL AND total_latency_ms > 0),
loads AS (
  SELECT a.server_id, a.s, count(*) AS n
  FROM (SELECT DISTINCT server_id, s FROM r) a JOIN r b ON b.server_id = a.server_id AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL)
SELECT r.server_id, make_timestamptz(r.s - r.s % 3600000000) AS hour_start, count(*) AS responses,
       max(loads.n) AS peak_in_flight, avg(queue_wait_ms) AS avg_queue_wait_ms, avg(total_latency_ms) AS avg_latency_ms
FROM r JOIN loads ON loads.server_id = r.server_id AND loads.s = r.s
GROUP BY ALL
""")

LIFECYCLE_VIOLATIONS_SQL = with_silver(f"""
WITH {EARLIEST},
e AS (SELECT * FROM once WHERE conversation_id IS NOT NULL),
c AS (
  SELECT conversation_id, count(*) FILTER (event_type = 'conversation_started') AS starts,
         min(event_timestamp) FILTER (event_type = 'conversation_started') AS started,
         max(event_timestamp) FILTER (event_type = 'conversation_closed') AS closed,
         min(event_timestamp) FILTER (event_type = 'prompt_submitted') AS prompted,
         count(*) FILTER (event_type = 'prompt_submitted') AS prompts
  FROM e GROUP BY conversation_id),
found AS (
  SELECT conversation_id, 'no_start' AS violation FROM e JOIN c USING (conversation_id) WHERE starts = 0
  UNION ALL SELECT conversation_id, 'before_start' FROM e JOIN c USING (conversation_id) WHERE event_timestamp < started
  UNION ALL SELECT conversation_id, 'after_close' FROM e JOIN c USING (conversation_id) WHERE event_timestamp > closed
  UNION ALL SELECT conversation_id, 'no_prompt' FROM e JOIN c USING (conversation_id)
    WHERE event_type = 'model_response' AND event_timestamp IS NOT NULL AND NOT coalesce(prompted <= event_timestamp, false)
  UNION ALL SELECT f.conversation_id, 'early_feedback' FROM e f JOIN e r ON r.event_id = f.response_id
    WHERE f.event_type = 'feedback' AND r.event_type = 'model_response' AND f.event_timestamp < r.event_timestamp
  UNION ALL SELECT conversation_id, 'wrong_turn_count' FROM e JOIN c USING (conversation_id)
    WHERE event_type = 'conversation_closed' AND turn_count IS DISTINCT FROM prompts)
SELECT conversation_id, violation, count(*) AS events FROM found GROUP BY ALL
""")
