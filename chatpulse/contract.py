"""The telemetry event contract: fields, types, allowed enum values and required fields.

Everything that validates, types or documents an event reads from here, so the rules live in
one place as data rather than being repeated in code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six event types the product emits.
EVENT_TYPES = (
    "user_login",
    "conversation_started",
    "prompt_submitted",
    "model_response",
    "feedback",
    "conversation_closed",
)

# Allowed values of the 13 enum columns. Matching is exact: case and spaces count.
ENUMS: dict[str, tuple[str, ...]] = {
    "event_type": EVENT_TYPES,
    "subscription_tier": ("free", "pro", "enterprise"),
    "device_type": ("mobile", "desktop", "tablet", "api"),
    "device_os": ("android", "ios", "windows", "macos", "linux", "other"),
    "login_status": ("success", "failure", "locked", "mfa_timeout", "server_error"),
    "failure_reason": (
        "invalid_password",
        "account_not_found",
        "account_locked",
        "mfa_timeout",
        "mfa_invalid",
        "session_expired",
        "server_error",
        "unknown",
    ),
    "status": ("success", "error", "timeout", "rate_limited"),
    "error_code": (
        "MODEL_TIMEOUT",
        "MODEL_OVERLOADED",
        "GPU_OOM",
        "INVALID_PROMPT",
        "SAFETY_FILTER",
        "CONTEXT_LENGTH_EXCEEDED",
        "NETWORK_ERROR",
        "INTERNAL_ERROR",
    ),
    "model_provider": ("local", "api"),
    "feedback_type": ("thumbs_up", "thumbs_down", "star_rating", "text", "report"),
    "prompt_category": (
        "coding",
        "writing",
        "math",
        "research",
        "summarization",
        "translation",
        "reasoning",
        "conversation",
        "unknown",
    ),
    "close_reason": ("user_closed", "timeout", "system_error", "max_turns_reached"),
    "feedback_category": ("accuracy", "tone", "speed", "relevance", "helpfulness"),
}

# Fields that must be non-null for each event type in clean data.
REQUIRED: dict[str, tuple[str, ...]] = {
    "user_login": (
        "user_id",
        "subscription_tier",
        "device_type",
        "device_os",
        "country_code",
        "login_status",
    ),
    "conversation_started": ("user_id", "session_id", "subscription_tier", "conversation_id"),
    "prompt_submitted": (
        "user_id",
        "session_id",
        "conversation_id",
        "prompt_char_count",
        "prompt_token_count",
        "prompt_category",
    ),
    "model_response": (
        "user_id",
        "session_id",
        "conversation_id",
        "model_provider",
        "model_name",
        "status",
        "prompt_token_count",
        "response_token_count",
        "total_latency_ms",
        "inference_latency_ms",
        "queue_wait_ms",
        "time_to_first_token_ms",
        "estimated_cost_usd",
    ),
    "feedback": ("user_id", "session_id", "conversation_id", "response_id", "feedback_type"),
    "conversation_closed": (
        "user_id",
        "session_id",
        "conversation_id",
        "close_reason",
        "turn_count",
        "conversation_duration_seconds",
    ),
}

# The four keys every landing document must carry (their values may be null).
ENVELOPE_KEYS = ("event_id", "event_type", "event_timestamp", "schema_version")

# The keys common to all events.
COMMON_FIELDS = ("event_id", "event_type", "event_timestamp", "event_date", "schema_version")

CURRENT_SCHEMA_VERSION = "2.0"

# Field renames from the legacy 1.0 document layout to the current one.
LEGACY_RENAMES = {
    "timestamp": "event_timestamp",
    "model_id": "model_name",
    "input_tokens": "prompt_token_count",
    "output_tokens": "response_token_count",
    "feedback_rating": "rating_value",
    "total_turns": "turn_count",
}

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

# The 37 contract columns in their canonical order, with their clean (silver) types.
FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("event_id", _S),
    ("event_type", _S),
    ("event_timestamp", T.TimestampType()),
    ("event_date", T.DateType()),
    ("schema_version", _S),
    ("user_id", _S),
    ("session_id", _S),
    ("conversation_id", _S),
    ("subscription_tier", _S),
    ("device_type", _S),
    ("device_os", _S),
    ("country_code", _S),
    ("login_status", _S),
    ("failure_reason", _S),
    ("prompt_char_count", _L),
    ("prompt_token_count", _L),
    ("prompt_category", _S),
    ("model_provider", _S),
    ("model_name", _S),
    ("status", _S),
    ("error_code", _S),
    ("response_token_count", _L),
    ("total_latency_ms", _L),
    ("inference_latency_ms", _L),
    ("queue_wait_ms", _L),
    ("time_to_first_token_ms", _L),
    ("estimated_cost_usd", _D),
    ("server_id", _S),
    ("server_region", _S),
    ("server_instance_type", _S),
    ("response_id", _S),
    ("feedback_type", _S),
    ("feedback_category", _S),
    ("rating_value", _L),
    ("close_reason", _S),
    ("turn_count", _L),
    ("conversation_duration_seconds", _L),
)

COLUMNS: tuple[str, ...] = tuple(name for name, _ in FIELDS)
FIELD_TYPES: dict[str, T.DataType] = dict(FIELDS)

SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FIELDS])

# Raw feed rows: the contract with the timestamp still as text, plus the delivered file name.
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, _S if n == "event_timestamp" else t, True) for n, t in FIELDS]
    + [T.StructField("source_file", _S, True)]
)
BRONZE_COLUMNS: tuple[str, ...] = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Document fields whose values are numbers; every other field is text.
NUMERIC_FIELDS = tuple(n for n, t in FIELDS if isinstance(t, (T.LongType, T.DoubleType)))
