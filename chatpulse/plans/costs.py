"""Jobs on changes and late arrivals of cost, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import costs as C
from chatpulse.plans.behaviour import EARLIEST
from chatpulse.plans.cleaning import clean_events_of, with_silver
from chatpulse.sources.tables import read_rate_card, read_telemetry


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why did a model's cost change since the day before: more responses, more tokens, or new prices."""
    day = lambda pick: read_telemetry(spark, data_dir).select(pick("event_date")).scalar()
    return C.cost_change_drivers(clean_events_of(spark, data_dir), read_rate_card(spark, data_dir), day(F.min), day(F.max))


def cost_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How final is a day's cost: what was known of it on every later day."""
    last_day = read_telemetry(spark, data_dir).select(F.max("event_date")).scalar()
    return C.cost_as_known(clean_events_of(spark, data_dir), last_day)


COST_CHANGE_DRIVERS_SQL = with_silver("""
WITH d AS (
  SELECT event_date, model_name, silver.model_provider, count(*) AS n, coalesce(sum(estimated_cost_usd::DECIMAL(30, 9))::DOUBLE, 0) AS c,
         sum(prompt_token_count / 1000 * input_usd_per_1k + response_token_count / 1000 * output_usd_per_1k) AS p
  FROM silver LEFT JOIN rate_card USING (model_name) WHERE event_type = 'model_response'
  GROUP BY event_date, model_name, silver.model_provider),
bounds AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM telemetry_events),
keys AS (
  SELECT DISTINCT (event_date + k)::DATE AS event_date, model_name, model_provider
  FROM d, (VALUES (0), (1)) AS v(k)),
b AS (
  SELECT keys.*, coalesce(t.n, 0) AS n, coalesce(y.n, 0) AS n0, coalesce(t.c, 0) AS c, coalesce(y.c, 0) AS c0,
         t.p AS p, nullif(y.p, 0) AS p0
  FROM keys
  LEFT JOIN d t ON t.event_date = keys.event_date AND t.model_name IS NOT DISTINCT FROM keys.model_name
                AND t.model_provider IS NOT DISTINCT FROM keys.model_provider
  LEFT JOIN d y ON y.event_date + 1 = keys.event_date AND y.model_name IS NOT DISTINCT FROM keys.model_name
                AND y.model_provider IS NOT DISTINCT FROM keys.model_provider),
e AS (
  SELECT event_date, model_name, model_provider, c - c0 AS change,
         CASE WHEN n = 0 OR n0 = 0 THEN c - c0 ELSE c0 * (n / n0 - 1) END AS volume,
         CASE WHEN n = 0 OR n0 = 0 THEN 0 WHEN p / p0 IS NULL THEN c - c0 * n / n0 ELSE c0 * (p / p0 - n / n0) END AS usage,
         CASE WHEN n = 0 OR n0 = 0 THEN 0 ELSE c - c0 * p / p0 END AS price
  FROM b, bounds WHERE event_date > lo AND event_date <= hi)
SELECT event_date, model_name, model_provider,
       sign(change) * floor(round(abs(change) * 1e6, 3) + 0.5) / 1e6 AS cost_change_usd,
       sign(volume) * floor(round(abs(volume) * 1e6, 3) + 0.5) / 1e6 AS volume_effect_usd,
       sign(usage) * floor(round(abs(usage) * 1e6, 3) + 0.5) / 1e6 AS usage_effect_usd,
       sign(price) * floor(round(abs(price) * 1e6, 3) + 0.5) / 1e6 AS price_effect_usd
FROM e
""")

COST_AS_KNOWN_SQL = with_silver(f"""
WITH {EARLIEST},
r AS (
  SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS usage_date, event_date, estimated_cost_usd AS cost
  FROM once WHERE event_type = 'model_response' AND event_timestamp IS NOT NULL),
days AS (
  SELECT usage_date, unnest(generate_series(min(event_date), (SELECT max(event_date) FROM telemetry_events), INTERVAL 1 DAY))::DATE AS known_on
  FROM r GROUP BY usage_date)
SELECT usage_date, known_on, count(*) AS responses, coalesce(sum(cost), 0) AS total_cost_usd,
       count(*) / (SELECT count(*) FROM r a WHERE a.usage_date = days.usage_date) AS final_share
FROM days JOIN r USING (usage_date) WHERE r.event_date <= known_on
GROUP BY usage_date, known_on
""")
