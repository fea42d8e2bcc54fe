"""How people and servers behave over time: returning users, conversation turns, server load.

A conversation or a server may hold a large share of all rows. Running values are therefore
computed within short pieces of time first and then carried over one summary row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.cleaning import earliest_copy
from chatpulse.operators.reports import BEFORE, SO_FAR, feedback_per_response, place_in_conversation

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def user_retention_cohorts(silver: DataFrame, last_day: Column) -> DataFrame:
    """Share of each first-login cohort that logs in again on every later day up to ``last_day``.

    Users count on the arrival days of their successful logins. Days on which nobody of a cohort
    returned have a row with 0.
    """
    active = (
        silver.where("event_type = 'user_login' AND login_status = 'success'")
        .select("user_id", "event_date")
        .distinct()
        .withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("user_id")))
    )
    returned = active.groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("days_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    cohorts = active.where("event_date = cohort_date").groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    days = F.sequence(F.lit(0), F.date_diff(last_day, "cohort_date"))
    every_day = cohorts.select("cohort_date", F.explode(days).alias("days_since"), "cohort_users")
    users = F.coalesce("active_users", F.lit(0).cast("bigint"))
    return every_day.join(returned, ["cohort_date", "days_since"], "left").select(
        "cohort_date",
        "days_since",
        "cohort_users",
        users.alias("active_users"),
        (users / F.col("cohort_users")).alias("retention_rate"),
    )


def conversation_turns(silver: DataFrame) -> DataFrame:
    """One row per model response: its turn, the prompt it answers and the feedback on it.

    An event id that arrived on several days counts once, on the earliest.
    """
    once = earliest_copy(
        silver.select(
            "event_id", "event_date", "event_type", "event_timestamp", "conversation_id", "prompt_category",
            "model_name", "status", "total_latency_ms", "estimated_cost_usd",
            "response_id", "feedback_type", "rating_value",
        )
    )
    responses = place_in_conversation(once, "model_name", "status", "total_latency_ms", "estimated_cost_usd")
    feedback = feedback_per_response(once).select(F.col("_rid").alias("event_id"), "fb_rows", "rated", "rating_sum")
    return (
        responses.join(feedback, "event_id", "left")
        .select(
            "event_id",
            "conversation_id",
            "turn",
            "prompt_event_id",
            "prompt_category",
            "model_name",
            "status",
            "total_latency_ms",
            "estimated_cost_usd",
            F.coalesce("fb_rows", F.lit(0).cast("bigint")).alias("feedback_count"),
            F.try_divide(F.col("rating_sum").cast("double"), F.col("rated")).alias("avg_rating"),
        )
    )


def lifecycle_violations(silver: DataFrame) -> DataFrame:
    """How many events of each conversation break a rule of its lifecycle, one row per broken rule.

    Rules: there is a start (``no_start`` counts all events otherwise); nothing comes before the first
    start or after the last close; a response has a prompt before it; feedback follows its response; a
    close tells the number of prompts. An event that arrived on several days counts once; events without a
    time can only break the first and the last rule.
    """
    events = earliest_copy(
        silver.select("event_id", "event_date", "event_type", "event_timestamp", "conversation_id", "response_id", "turn_count")
    ).where("conversation_id IS NOT NULL")
    is_type = lambda kind: F.col("event_type") == kind
    time_of = lambda kind: F.when(is_type(kind), F.col("event_timestamp"))
    facts = events.groupBy("conversation_id").agg(
        F.count_if(is_type("conversation_started")).alias("_starts"),
        F.min(time_of("conversation_started")).alias("_started"),
        F.max(time_of("conversation_closed")).alias("_closed"),
        F.min(time_of("prompt_submitted")).alias("_prompted"),
        F.count_if(is_type("prompt_submitted")).alias("_prompts"),
    )
    at = F.col("event_timestamp")
    rules = {
        "no_start": F.col("_starts") == 0,
        "before_start": at < F.col("_started"),
        "after_close": at > F.col("_closed"),
        "no_prompt": is_type("model_response") & at.isNotNull() & ~F.coalesce(F.col("_prompted") <= at, F.lit(False)),
        "wrong_turn_count": is_type("conversation_closed") & ~F.col("turn_count").eqNullSafe(F.col("_prompts")),
    }
    # Events of one kind and time break the same rules, so a long conversation meets its facts in few rows.
    alike = events.groupBy("conversation_id", "event_type", "event_timestamp", "turn_count").agg(F.count(F.lit(1)).alias("_n"))
    broken = F.array_compact(F.array(*[F.when(broke, F.lit(name)) for name, broke in rules.items()]))
    found = alike.join(facts, "conversation_id").select("conversation_id", F.explode(broken).alias("violation"), "_n")
    responses = events.where(is_type("model_response")).select(F.col("event_id").alias("response_id"), at.alias("_answered"))
    early = (
        events.where(is_type("feedback"))
        .join(responses, "response_id")
        .where(at < F.col("_answered"))
        .select("conversation_id", F.lit("early_feedback").alias("violation"), F.lit(1).cast("bigint").alias("_n"))
    )
    return found.union(early).groupBy("conversation_id", "violation").agg(F.sum("_n").alias("events"))


def server_load_by_hour(silver: DataFrame) -> DataFrame:
    """Responses that each server starts per UTC hour, the most it handles at once, and its waits.

    A response is in flight from its start (its time less its latency) until just before its
    return. Starts add one and returns take one away; the running sum at a start is the load.
    """
    responses = earliest_copy(
        silver.where("event_type = 'model_response'").select(
            "event_id", "event_date", "event_timestamp", "server_id", "total_latency_ms", "queue_wait_ms"
        )
    ).where("server_id IS NOT NULL AND event_timestamp IS NOT NULL AND total_latency_ms > 0")
    end = F.unix_micros("event_timestamp")
    start = end - F.col("total_latency_ms") * 1000
    change = lambda at, step: F.struct(at.alias("at"), F.lit(step).alias("step"))
    changes = responses.select(
        "server_id", "total_latency_ms", "queue_wait_ms", F.explode(F.array(change(start, 1), change(end, -1))).alias("_c")
    )
    started = F.col("_c.step") == 1
    moments = changes.groupBy("server_id", F.col("_c.at").alias("_at")).agg(
        F.sum("_c.step").alias("_change"),
        F.count_if(started).alias("_starts"),
        F.sum(F.when(started, F.col("queue_wait_ms"))).alias("_wait"),
        F.count(F.when(started, F.col("queue_wait_ms"))).alias("_waits"),
        F.sum(F.when(started, F.col("total_latency_ms"))).alias("_latency"),
    )
    minute = F.floor(F.col("_at") / MINUTE_MICROS)
    in_minute = Window.partitionBy("server_id", "_minute").orderBy("_at").rowsBetween(*SO_FAR)
    minutes = (
        moments.withColumn("_minute", minute)
        .withColumn("_load", F.sum("_change").over(in_minute))
        .groupBy("server_id", "_minute")
        .agg(
            F.max(F.when(F.col("_starts") > 0, F.col("_load"))).alias("_peak"),
            *[F.sum(c).alias(c) for c in ("_change", "_starts", "_wait", "_waits", "_latency")],
        )
    )
    earlier = Window.partitionBy("server_id").orderBy("_minute").rowsBetween(*BEFORE)
    loaded = minutes.withColumn("_peak", F.col("_peak") + F.coalesce(F.sum("_change").over(earlier), F.lit(0)))
    hours = (
        loaded.where("_starts > 0")
        .groupBy("server_id", F.floor(F.col("_minute") / 60).alias("_hour"))
        .agg(F.max("_peak").alias("_peak"), *[F.sum(c).alias(c) for c in ("_starts", "_wait", "_waits", "_latency")])
    )
    return hours.select(
        "server_id",
        F.timestamp_micros(F.col("_hour") * HOUR_MICROS).alias("hour_start"),
        F.col("_starts").alias("responses"),
        F.col("_peak").alias("peak_in_flight"),
        F.try_divide(F.col("_wait").cast("double"), F.col("_waits")).alias("avg_queue_wait_ms"),
        (F.col("_latency").cast("double") / F.col("_starts")).alias("avg_latency_ms"),
    )
