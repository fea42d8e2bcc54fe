"""Cleaning jobs over the delivered feed: deduplication, validation reports and repricing.

Every job takes ``(spark, data_dir)`` and reads ``telemetry_events`` (and ``rate_card``) from
that folder. The ``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.functions.numeric import round_half_up
from chatpulse.operators import cleaning as C
from chatpulse.sources.storage import materialized_silver, newest_silver
from chatpulse.sources.tables import TELEMETRY_EVENTS, read_rate_card, read_telemetry, table_path


def clean_events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events of the feed in ``data_dir``, cleaned once per day of the feed.

    The first call after a change to the feed cleans the days that the changed files hold and
    stores them by arrival day under the cluster's shared folder. Later calls read that table, so
    every report scans silver in parallel and reads only the columns it needs.
    """
    return materialized_silver(spark, table_path(data_dir, TELEMETRY_EVENTS), lambda: read_telemetry(spark, data_dir))


def newest_clean_events(spark: SparkSession, data_dir: str, n: int, wanted: Column) -> DataFrame:
    """Silver events of the days that hold the ``n`` newest of those ``wanted``, and perhaps more."""
    path = table_path(data_dir, TELEMETRY_EVENTS)
    return newest_silver(spark, path, lambda: read_telemetry(spark, data_dir), n, wanted)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (arrival day, event id), the first copy by type then file name."""
    return C.dedup_keep_first(read_telemetry(spark, data_dir))


def enum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events holding enum values outside the allowed lists."""
    return C.enum_check(read_telemetry(spark, data_dir))


def required_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events missing fields their type requires."""
    return C.required_check(read_telemetry(spark, data_dir))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer contract violations: bad timestamps, non-UUID ids, ratings outside 1..5."""
    return C.contract_check(read_telemetry(spark, data_dir))


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's UTC event date against its arrival date."""
    return C.derive_event_date(read_telemetry(spark, data_dir))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that silver validation rejects, with their reasons."""
    return C.silver_rejects(read_telemetry(spark, data_dir))


def silver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day accounting of feed rows into silver."""
    return C.silver_metrics(read_telemetry(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table computed from the feed (no write)."""
    return C.clean_events(read_telemetry(spark, data_dir))


def price_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice every clean model response with the current rate card.

    The rate card is one row per model and does not grow with traffic; Spark's adaptive planner
    broadcasts it after measuring it, and falls back to a shuffle join if it ever were large.
    """
    responses = clean_events_of(spark, data_dir).where(F.col("event_type") == "model_response")
    rates = read_rate_card(spark, data_dir).select("model_name", "input_usd_per_1k", "output_usd_per_1k")
    priced = responses.join(rates, "model_name", "left")
    raw = (
        F.col("prompt_token_count") / F.lit(1000.0) * F.col("input_usd_per_1k")
        + F.col("response_token_count") / F.lit(1000.0) * F.col("output_usd_per_1k")
    )
    price = round_half_up(raw, 6)
    return priced.select(
        "event_date",
        "event_id",
        "model_name",
        "estimated_cost_usd",
        price.alias("priced_cost_usd"),
        (price - F.col("estimated_cost_usd")).alias("cost_diff_usd"),
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _sql_parse_ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
        f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} ELSE {col} || 'Z' END"
        " AS TIMESTAMPTZ)) END"
    )


_ENUM_OK = " AND ".join(f"({c} IS NULL OR {c} IN ({_sql_list(v)}))" for c, v in contract.ENUMS.items())
_REQUIRED_OK = "event_type IS NOT NULL AND " + " AND ".join(
    f"NOT (event_type = '{t}' AND ({' OR '.join(f'{f} IS NULL' for f in fields)}))"
    for t, fields in contract.REQUIRED.items()
)
_BRONZE_COLS = ", ".join(contract.BRONZE_COLUMNS)
_SILVER_SELECT = ", ".join(
    _sql_parse_ts("event_timestamp") + " AS event_timestamp" if c == "event_timestamp" else c
    for c in contract.COLUMNS
)

# Deduplicated feed: first copy per (event_date, event_id) by event_type (nulls first), source_file.
DEDUP_KEEP_FIRST_SQL = f"""
SELECT {_BRONZE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, event_id
                               ORDER BY event_type ASC NULLS FIRST, source_file ASC) AS _rn
  FROM telemetry_events WHERE event_id IS NOT NULL
) WHERE _rn = 1
"""

# Silver: deduplicated rows passing the enum and required-field checks, timestamp typed.
CLEAN_EVENTS_SQL = f"""
SELECT {_SILVER_SELECT} FROM ({DEDUP_KEEP_FIRST_SQL}) d
WHERE {_ENUM_OK} AND ({_REQUIRED_OK})
"""


def with_silver(body: str) -> str:
    """Prefix a query with a ``silver`` CTE holding the clean events."""
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"WITH silver AS ({CLEAN_EVENTS_SQL}),\n{text[5:]}"
    return f"WITH silver AS ({CLEAN_EVENTS_SQL})\n{text}"


PRICE_TOKENS_SQL = with_silver("""
SELECT s.event_date, s.event_id, s.model_name, s.estimated_cost_usd,
       sign(p) * floor(abs(p) * 1e6 + 0.5) / 1e6 AS priced_cost_usd,
       sign(p) * floor(abs(p) * 1e6 + 0.5) / 1e6 - s.estimated_cost_usd AS cost_diff_usd
FROM (
  SELECT s.*, s.prompt_token_count / 1000.0 * r.input_usd_per_1k
              + s.response_token_count / 1000.0 * r.output_usd_per_1k AS p
  FROM silver s LEFT JOIN rate_card r ON s.model_name = r.model_name
  WHERE s.event_type = 'model_response'
) s
""")

SILVER_METRICS_SQL = f"""
WITH raw AS (
  SELECT event_date, count(*) AS rows_in, count(*) FILTER (WHERE event_id IS NULL) AS null_id_rejects,
         count(*) FILTER (WHERE event_id IS NOT NULL) AS keyed,
         count(DISTINCT event_id) AS ids
  FROM telemetry_events GROUP BY event_date
), d AS (
  SELECT event_date,
         count(*) FILTER (WHERE NOT ({_ENUM_OK})) AS enum_rejects,
         count(*) FILTER (WHERE ({_ENUM_OK}) AND NOT ({_REQUIRED_OK})) AS required_rejects,
         count(*) FILTER (WHERE ({_ENUM_OK}) AND ({_REQUIRED_OK})) AS rows_out
  FROM ({DEDUP_KEEP_FIRST_SQL}) GROUP BY event_date
)
SELECT raw.event_date, rows_in, null_id_rejects, keyed - ids AS duplicates_removed,
       coalesce(enum_rejects, 0) AS enum_rejects, coalesce(required_rejects, 0) AS required_rejects,
       coalesce(rows_out, 0) AS rows_out
FROM raw LEFT JOIN d USING (event_date)
"""

DERIVE_EVENT_DATE_SQL = f"""
SELECT event_date, source_file, event_id, dd AS derived_date,
       CAST(event_date - dd AS INTEGER) AS days_late
FROM (
  SELECT DISTINCT event_date, source_file, event_id,
         CAST({_sql_parse_ts("event_timestamp")} AS DATE) AS dd
  FROM telemetry_events
)
"""


def _sql_names_where(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(checks))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_ENUM_BAD = _sql_names_where(
    [(c, f"{c} IS NOT NULL AND {c} NOT IN ({_sql_list(v)})") for c, v in contract.ENUMS.items()]
)
_needed_by: dict[str, list[str]] = {}
for _t, _fields in contract.REQUIRED.items():
    for _f in _fields:
        _needed_by.setdefault(_f, []).append(_t)
_MISSING = _sql_names_where(
    [("event_type", "event_type IS NULL")]
    + [(f, f"{f} IS NULL AND event_type IN ({_sql_list(ts)})") for f, ts in _needed_by.items()]
)

ENUM_CHECK_SQL = f"""
SELECT event_date, event_id, bad_columns FROM (
  SELECT event_date, event_id, {_ENUM_BAD} AS bad_columns FROM ({DEDUP_KEEP_FIRST_SQL})
) WHERE len(bad_columns) > 0
"""

REQUIRED_CHECK_SQL = f"""
SELECT event_date, event_id, event_type, missing_columns FROM (
  SELECT event_date, event_id, event_type, {_MISSING} AS missing_columns FROM ({DEDUP_KEEP_FIRST_SQL})
) WHERE len(missing_columns) > 0
"""

_UUID = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

CONTRACT_CHECK_SQL = f"""
SELECT event_date, event_id, violations FROM (
  SELECT event_date, event_id, {_sql_names_where([
      ("bad_timestamp", f"({_sql_parse_ts('event_timestamp')}) IS NULL"),
      ("bad_event_id", f"NOT regexp_matches(event_id, '{_UUID}')"),
      ("rating_out_of_range", "rating_value IS NOT NULL AND NOT (rating_value BETWEEN 1 AND 5)"),
  ])} AS violations
  FROM ({DEDUP_KEEP_FIRST_SQL})
) WHERE len(violations) > 0
"""

SILVER_QUARANTINE_SQL = f"""
SELECT DISTINCT event_date, source_file, event_id, event_type, ['null_event_id'] AS reasons
FROM telemetry_events WHERE event_id IS NULL
UNION ALL
SELECT event_date, source_file, event_id, event_type,
       list_sort(list_concat(list_transform(bad, lambda x: 'bad_enum:' || x),
                             list_transform(miss, lambda x: 'missing:' || x))) AS reasons
FROM (SELECT *, {_ENUM_BAD} AS bad, {_MISSING} AS miss FROM ({DEDUP_KEEP_FIRST_SQL}))
WHERE len(bad) > 0 OR len(miss) > 0
"""
