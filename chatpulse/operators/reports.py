"""Further analyses over silver events and the gold tables.

Design rules used throughout:

* aggregate to the join key before joining (feedback is reduced per response id, activity per
  user-day), so joins are one-to-one and a hot key is combined map-side first;
* attribute "the latest earlier X" with one window that carries a value forward in time order
  (an as-of join), never by pairing rows;
* trailing-window metrics use range frames over the day number on small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.numeric import EXACT_SUM_TYPE, pct, round_half_up
from chatpulse.functions.timecols import utc_date, utc_hour, utc_weekday
from chatpulse.operators.analytics import feedback_rating
from chatpulse.operators.cleaning import earliest_copy

MODEL = ("model_name", "model_provider")

SO_FAR = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)


def _cost_sum(cond: Column | None = None) -> Column:
    c = F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE)
    return F.sum(c if cond is None else F.when(cond, c))


def _cost_r4_or_zero(total: str) -> Column:
    return F.coalesce(round_half_up(F.col(total).cast("double"), 4), F.lit(0.0))


def _et(name: str) -> Column:
    return F.col("event_type") == name


def _latest_order() -> Column:
    return F.struct(F.col("event_timestamp").isNotNull(), F.col("event_timestamp"), F.col("event_id"))


def _earliest_order() -> Column:
    return F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("event_id"))


def conversation_lifecycle(silver: DataFrame) -> DataFrame:
    """One row per conversation tying start, prompts, responses, feedback and close together."""
    ev = earliest_copy(
        silver.where(F.col("conversation_id").isNotNull()).select(
            "event_id", "event_date", "event_type", "event_timestamp", "conversation_id", "user_id", "status",
            "estimated_cost_usd", "close_reason", "turn_count", "conversation_duration_seconds",
        )
    )
    start, close = _et("conversation_started"), _et("conversation_closed")
    latest_close = F.when(close, _latest_order())
    agg = ev.groupBy("conversation_id").agg(
        F.min_by(F.col("user_id"), F.when(start, _earliest_order())).alias("user_id"),
        F.min(F.when(start, F.col("event_timestamp"))).alias("started_at"),
        F.max(F.when(close, F.col("event_timestamp"))).alias("closed_at"),
        F.count_if(_et("prompt_submitted")).alias("prompts"),
        F.count_if(_et("model_response")).alias("responses"),
        F.count_if(_et("model_response") & (F.col("status") != "success")).alias("failed_responses"),
        F.count_if(_et("feedback")).alias("feedback"),
        _cost_sum().alias("_cost"),
        F.max_by(F.col("close_reason"), latest_close).alias("close_reason"),
        F.max_by(F.col("turn_count"), latest_close).alias("turn_count"),
        F.max_by(F.col("conversation_duration_seconds"), latest_close).alias("duration_seconds"),
    )
    return agg.select(
        "conversation_id",
        "user_id",
        "started_at",
        "closed_at",
        "prompts",
        "responses",
        "failed_responses",
        "feedback",
        _cost_r4_or_zero("_cost").alias("total_cost_usd"),
        "close_reason",
        "turn_count",
        "duration_seconds",
    )


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per login session: user, first and last event, activity and cost."""
    ev = earliest_copy(
        silver.where(F.col("session_id").isNotNull()).select(
            "event_id", "event_date", "event_type", "event_timestamp", "session_id", "user_id", "conversation_id",
            "estimated_cost_usd",
        )
    )
    agg = ev.groupBy("session_id").agg(
        F.min_by(F.col("user_id"), _earliest_order()).alias("user_id"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.count_if(_et("prompt_submitted")).alias("prompts"),
        F.count_if(_et("model_response")).alias("responses"),
        _cost_sum().alias("_cost"),
    )
    span = F.floor((F.unix_micros("last_event_at") - F.unix_micros("first_event_at")) / F.lit(1_000_000))
    return agg.select(
        "session_id",
        "user_id",
        "first_event_at",
        "last_event_at",
        span.cast("bigint").alias("active_seconds"),
        "events",
        "conversations",
        "prompts",
        "responses",
        _cost_r4_or_zero("_cost").alias("total_cost_usd"),
    )


def _day_number(c: str = "event_date") -> Column:
    return F.unix_date(F.col(c)).cast("bigint")


def rolling_7day_model_metrics(model_perf: DataFrame) -> DataFrame:
    """Trailing seven-day sums per model over the small per-day model table."""
    w = Window.partitionBy(*MODEL).orderBy(_day_number()).rangeBetween(-6, 0)
    rolled = model_perf.select(
        "event_date",
        *MODEL,
        F.sum("invocation_count").over(w).alias("invocations_7d"),
        F.sum("success_count").over(w).alias("successes_7d"),
        F.sum(F.col("total_cost_usd").try_cast(EXACT_SUM_TYPE)).over(w).cast("double").alias("_cost"),
        F.count(F.lit(1)).over(w).alias("days_7d"),
    )
    return rolled.select(
        "event_date",
        *MODEL,
        "invocations_7d",
        "successes_7d",
        pct(F.col("successes_7d"), F.col("invocations_7d")).alias("success_rate_7d"),
        round_half_up("_cost", 4).alias("cost_7d"),
        "days_7d",
    )


def length_bucket(n: Column) -> Column:
    return (
        F.when(n < 100, F.lit("<100"))
        .when(n <= 499, F.lit("100-499"))
        .when(n <= 1999, F.lit("500-1999"))
        .when(n <= 9999, F.lit("2000-9999"))
        .when(n >= 10000, F.lit(">=10000"))
    )


def prompt_length_distribution(silver: DataFrame) -> DataFrame:
    prompts = silver.where(_et("prompt_submitted"))
    return prompts.groupBy(
        "event_date", "prompt_category", length_bucket(F.col("prompt_char_count")).alias("length_bucket")
    ).agg(F.count(F.lit(1)).alias("prompts"), F.sum("prompt_token_count").alias("total_tokens"))


def login_outcomes(silver: DataFrame) -> DataFrame:
    """Daily logins by device, status and failure reason, with their share of the device's logins."""
    agg = (
        silver.where(_et("user_login"))
        .groupBy("event_date", "device_type", "login_status", "failure_reason")
        .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users"))
    )
    per_device = Window.partitionBy("event_date", "device_type")
    return agg.select(
        "event_date",
        "device_type",
        "login_status",
        "failure_reason",
        "logins",
        "users",
        pct(F.col("logins"), F.sum("logins").over(per_device)).alias("share_pct"),
    )


def latency_trend_slope(model_perf: DataFrame, window: Column, origin: Column) -> DataFrame:
    """Least-squares slope of each model's daily mean latency against days since ``origin``."""
    rows = model_perf.where(window).withColumn("_x", F.date_diff(F.col("event_date"), origin).cast("double"))
    agg = rows.groupBy(*MODEL).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(F.col("avg_latency_ms"), F.col("_x")).alias("_slope"),
        F.min_by("avg_latency_ms", "event_date").alias("first_avg_latency_ms"),
        F.max_by("avg_latency_ms", "event_date").alias("last_avg_latency_ms"),
    )
    return agg.select(
        *MODEL,
        "days",
        F.when(F.col("days") >= 2, F.col("_slope")).alias("slope_ms_per_day"),
        "first_avg_latency_ms",
        "last_avg_latency_ms",
    )


def late_arrival_report(silver: DataFrame) -> DataFrame:
    days_late = F.date_diff(F.col("event_date"), utc_date("event_timestamp")).cast("int")
    return silver.groupBy("event_date", days_late.alias("days_late")).agg(F.count(F.lit(1)).alias("events"))


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Per-day redeliveries and conflicts in the raw feed.

    The feed is counted in steps, each on what the last one left: distinct records, then distinct
    contents whatever their file, then ids, then days. So it is scanned once and nothing is joined.
    """
    count = F.count(F.lit(1))
    records = bronze.groupBy(*bronze.columns).agg(count.alias("_n"))
    contents = records.groupBy(*[c for c in bronze.columns if c != "source_file"]).agg(
        F.sum("_n").alias("_n"), count.alias("_distinct")
    )
    ids = contents.groupBy("event_date", "event_id").agg(
        F.sum("_n").alias("_n"), F.sum("_distinct").alias("_distinct"), count.alias("_versions")
    )
    first_day = F.min("event_date").over(Window.partitionBy("event_id"))
    named = F.col("event_id").isNotNull()
    return ids.withColumn("_first", first_day).groupBy("event_date").agg(
        F.sum("_n").alias("records"),
        F.sum("_distinct").alias("distinct_records"),
        F.coalesce(F.sum(F.when(~named, F.col("_n"))), F.lit(0).cast("bigint")).alias("null_ids"),
        F.count_if(named).alias("ids"),
        F.count_if(named & (F.col("_versions") >= 2)).alias("conflicting_ids"),
        F.count_if(named & (F.col("_first") < F.col("event_date"))).alias("repeated_from_earlier_day"),
    )


def orphan_feedback(silver: DataFrame) -> DataFrame:
    """Clean feedback whose response id matches no clean model response on any day."""
    responses = silver.where(_et("model_response")).select(F.col("event_id").alias("response_id"))
    feedback = silver.where(_et("feedback")).select("event_date", "event_id", "response_id", "user_id")
    return feedback.join(responses.distinct(), "response_id", "left_anti").select(
        "event_date", "event_id", "response_id", "user_id"
    )


def top_users_range(silver: DataFrame, window: Column, n: int = 20) -> DataFrame:
    responses = silver.where(window & _et("model_response") & F.col("user_id").isNotNull())
    agg = responses.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("prompt_token_count").alias("total_input_tokens"),
        F.sum("response_token_count").alias("total_output_tokens"),
        _cost_sum().alias("_cost"),
        F.count_distinct("event_date").alias("active_days"),
    )
    return (
        agg.select(
            "user_id",
            "requests",
            "total_input_tokens",
            "total_output_tokens",
            round_half_up(F.col("_cost").cast("double"), 4).alias("total_cost_usd"),
            "active_days",
        )
        .orderBy(F.desc_nulls_last("total_cost_usd"), "user_id")
        .limit(n)
    )


SEGMENT_LEVELS = ("subscription_tier", "device_type", "country_code")


def daily_active_users_by_segment(silver: DataFrame) -> DataFrame:
    """Distinct successful-login users per day, overall and per tier, device and country."""
    logins = silver.where(_et("user_login") & (F.col("login_status") == "success") & F.col("user_id").isNotNull())
    segments = F.array(
        F.struct(F.lit("all").alias("grouping_level"), F.lit(None).cast("string").alias("segment")),
        *[F.struct(F.lit(c).alias("grouping_level"), F.col(c).alias("segment")) for c in SEGMENT_LEVELS],
    )
    exploded = logins.select("event_date", "user_id", F.explode(segments).alias("_s")).select(
        "event_date", "_s.grouping_level", "_s.segment", "user_id"
    )
    return exploded.groupBy("event_date", "grouping_level", "segment").agg(
        F.count_distinct("user_id").alias("active_users")
    )


def server_error_rates(silver: DataFrame) -> DataFrame:
    st = F.col("status")
    agg = (
        silver.where(_et("model_response"))
        .groupBy("event_date", "server_region", "server_id")
        .agg(
            F.count(F.lit(1)).alias("invocations"),
            F.count_if(st == "error").alias("error_count"),
            F.count_if(st == "timeout").alias("timeout_count"),
            F.count_if(st == "rate_limited").alias("rate_limited_count"),
            F.count_if(st == "success").alias("_ok"),
            F.avg("total_latency_ms").alias("_lat"),
        )
    )
    return agg.select(
        "event_date",
        "server_region",
        "server_id",
        "invocations",
        "error_count",
        "timeout_count",
        "rate_limited_count",
        pct(F.col("invocations") - F.col("_ok"), F.col("invocations")).alias("failure_rate_pct"),
        pct(F.col("error_count"), F.col("invocations")).alias("error_rate_pct"),
        round_half_up("_lat", 1).alias("avg_latency_ms"),
    )


def feedback_per_response(silver: DataFrame) -> DataFrame:
    """Clean feedback reduced to one row per response id (counts and rating sums)."""
    ft = F.col("feedback_type")
    rating = feedback_rating()
    negative = ft.isin("thumbs_down", "report") | (F.col("rating_value") <= 2)
    return (
        silver.where(_et("feedback"))
        .select("response_id", "feedback_type", "rating_value")
        .groupBy(F.col("response_id").alias("_rid"))
        .agg(
            F.count(F.lit(1)).alias("fb_rows"),
            F.count(rating).alias("rated"),
            F.sum(rating).alias("rating_sum"),
            F.count_if(ft == "thumbs_up").alias("thumbs_up"),
            F.count_if(ft == "thumbs_down").alias("thumbs_down"),
            F.count_if(ft == "report").alias("reports"),
            F.count_if(negative).alias("negative"),
        )
    )


def _rated_responses(silver: DataFrame, response_cols: list[str]) -> DataFrame:
    """Responses (each id once, earliest day) joined one-to-one to their reduced feedback."""
    responses = earliest_copy(
        silver.where(_et("model_response")).select("event_id", "event_date", *response_cols)
    ).select(F.col("event_id").alias("_rid"), *response_cols)
    return feedback_per_response(silver).join(responses, "_rid", "inner")


def _avg_rating(total: str, n: str) -> Column:
    return round_half_up(F.try_divide(F.col(total).cast("double"), F.col(n).cast("double")), 2)


def feedback_by_model(silver: DataFrame) -> DataFrame:
    joined = _rated_responses(silver, list(MODEL))
    agg = joined.groupBy(*MODEL).agg(
        F.sum("fb_rows").alias("feedback_count"),
        F.sum("rated").alias("rated_count"),
        F.sum("rating_sum").alias("_rs"),
        F.sum("thumbs_up").alias("thumbs_up"),
        F.sum("thumbs_down").alias("thumbs_down"),
        F.sum("reports").alias("reports"),
    )
    return agg.select(
        *MODEL,
        "feedback_count",
        "rated_count",
        _avg_rating("_rs", "rated_count").alias("avg_rating"),
        "thumbs_up",
        "thumbs_down",
        "reports",
    )


#: Events without a time come after those of every hour.
NO_HOUR = 1 << 62


def place_in_conversation(events: DataFrame, *columns: str) -> DataFrame:
    """Each response's turn in its conversation and the latest prompt not after it.

    ``events`` holds prompts and responses, each id once. Turns follow the time, those without a
    time last, then the id. Among prompts of one time the greatest id counts; a response without a
    time has no prompt. A conversation is split by the hour, so that a very long one is many tasks.
    Returns event_id, conversation_id, turn, prompt_event_id, prompt_category and the given columns of the response.
    """
    is_response = F.col("event_type") == "model_response"
    timed = F.col("event_timestamp").isNotNull()
    prompt = F.struct(F.col("event_id").alias("id"), F.col("prompt_category").alias("category"))
    stacked = events.where(is_response | ((F.col("event_type") == "prompt_submitted") & timed)).select(
        "conversation_id",
        "event_id",
        "event_timestamp",
        is_response.cast("int").alias("_response"),
        F.when(~is_response, prompt).alias("_prompt"),
        F.coalesce(F.floor(F.unix_micros("event_timestamp") / 3_600_000_000), F.lit(NO_HOUR)).alias("_hour"),
        *columns,
    )
    order = (F.col("event_timestamp").asc_nulls_last(), "_response", "event_id")
    in_piece = Window.partitionBy("conversation_id", "_hour").orderBy(*order).rowsBetween(*SO_FAR)
    placed = (
        stacked.withColumn("_turn", F.sum("_response").over(in_piece))
        .withColumn("_latest", F.last("_prompt", ignorenulls=True).over(in_piece))
        .where("_response = 1")
    )
    pieces = stacked.groupBy("conversation_id", "_hour").agg(
        F.sum("_response").alias("_responses"),
        F.max_by("_prompt", F.when(F.col("_prompt").isNotNull(), F.struct("event_timestamp", "event_id"))).alias("_last"),
    )
    earlier = Window.partitionBy("conversation_id").orderBy("_hour").rowsBetween(*BEFORE)
    carried = pieces.select(
        "conversation_id",
        "_hour",
        F.coalesce(F.sum("_responses").over(earlier), F.lit(0)).alias("_turns_before"),
        F.last("_last", ignorenulls=True).over(earlier).alias("_prompt_before"),
    )
    answered = F.when(timed, F.coalesce("_latest", "_prompt_before"))
    return placed.join(carried, ["conversation_id", "_hour"]).select(
        "event_id",
        "conversation_id",
        (F.col("_turn") + F.col("_turns_before")).alias("turn"),
        answered["id"].alias("prompt_event_id"),
        answered["category"].alias("prompt_category"),
        *columns,
    )


def attribute_prompt_category(silver: DataFrame, responses: DataFrame) -> DataFrame:
    """Each response (``_rid``) with the category of its conversation's latest earlier prompt."""
    columns = ("conversation_id", "event_id", "event_timestamp")
    prompts = silver.where(_et("prompt_submitted")).select("event_type", *columns, "prompt_category")
    asked = responses.select(F.lit("model_response").alias("event_type"), *columns)
    placed = place_in_conversation(prompts.unionByName(asked, allowMissingColumns=True))
    return placed.select(F.col("event_id").alias("_rid"), "prompt_category")


def feedback_by_prompt_category(silver: DataFrame) -> DataFrame:
    responses = earliest_copy(
        silver.where(_et("model_response")).select("event_id", "event_date", "conversation_id", "event_timestamp")
    )
    categories = attribute_prompt_category(silver, responses)
    joined = feedback_per_response(silver).join(categories, "_rid", "inner")
    agg = joined.groupBy("prompt_category").agg(
        F.sum("fb_rows").alias("feedback_count"),
        F.sum("rated").alias("rated_count"),
        F.sum("rating_sum").alias("_rs"),
        F.sum("negative").alias("negative_count"),
    )
    return agg.select(
        "prompt_category",
        "feedback_count",
        "rated_count",
        _avg_rating("_rs", "rated_count").alias("avg_rating"),
        "negative_count",
    )


def model_cost_day_over_day(model_perf: DataFrame) -> DataFrame:
    cur = model_perf.select("event_date", *MODEL, "total_cost_usd", "invocation_count")
    prev = model_perf.select(
        F.date_add("event_date", 1).alias("event_date"), *MODEL, F.col("total_cost_usd").alias("prev_cost_usd")
    )
    j = cur.join(prev, ["event_date", *MODEL], "left")
    diff = F.col("total_cost_usd") - F.col("prev_cost_usd")
    return j.select(
        "event_date",
        *MODEL,
        "total_cost_usd",
        "invocation_count",
        "prev_cost_usd",
        round_half_up(diff, 4).alias("cost_change_usd"),
        F.when(F.col("prev_cost_usd") != 0, round_half_up(diff / F.col("prev_cost_usd") * F.lit(100.0), 2)).alias(
            "cost_change_pct"
        ),
    )


def latency_breakdown(silver: DataFrame, window: Column) -> DataFrame:
    both = F.col("queue_wait_ms").isNotNull() & F.col("total_latency_ms").isNotNull()
    agg = (
        silver.where(window & _et("model_response") & F.col("event_timestamp").isNotNull())
        .groupBy("model_name", utc_hour("event_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.avg("total_latency_ms").alias("_t"),
            F.avg("queue_wait_ms").alias("_q"),
            F.avg("inference_latency_ms").alias("_i"),
            F.avg("time_to_first_token_ms").alias("_f"),
            F.sum(F.when(both, F.col("queue_wait_ms"))).alias("_qs"),
            F.sum(F.when(both, F.col("total_latency_ms"))).alias("_ts"),
        )
    )
    return agg.select(
        "model_name",
        "hour",
        "responses",
        round_half_up("_t", 1).alias("avg_total_ms"),
        round_half_up("_q", 1).alias("avg_queue_ms"),
        round_half_up("_i", 1).alias("avg_inference_ms"),
        round_half_up("_f", 1).alias("avg_ttft_ms"),
        pct(F.col("_qs"), F.col("_ts")).alias("queue_share_pct"),
    )


def user_tier_history(silver: DataFrame) -> DataFrame:
    """Slowly changing tier history per user from successful logins (gaps and islands).

    Two phases keep a very active user from being one task: runs of equal tier are first found
    within (user, UTC day) pieces, then the run fragments (far fewer rows than logins) are
    stitched per user, starting a new version wherever the tier differs from the previous
    fragment's.
    """
    logins = earliest_copy(
        silver.where(
            _et("user_login")
            & (F.col("login_status") == "success")
            & F.col("user_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        ).select("event_id", "event_date", "user_id", "event_timestamp", "subscription_tier")
    ).withColumn("_day", F.floor(F.unix_micros("event_timestamp") / F.lit(86_400_000_000)))
    piece = Window.partitionBy("user_id", "_day").orderBy("event_timestamp", "event_id")
    same = F.lag("subscription_tier").over(piece).eqNullSafe(F.col("subscription_tier")) & F.lag(
        "event_id"
    ).over(piece).isNotNull()
    runs = logins.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(piece.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    fragments = runs.groupBy("user_id", "_day", "_run").agg(
        F.min_by("subscription_tier", F.struct("event_timestamp", "event_id")).alias("subscription_tier"),
        F.min(F.struct("event_timestamp", "event_id")).alias("_first"),
        F.count(F.lit(1)).alias("_logins"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_first")
    continues = F.lag("subscription_tier").over(per_user).eqNullSafe(F.col("subscription_tier")) & F.lag(
        "_first"
    ).over(per_user).isNotNull()
    versioned = fragments.withColumn("_new", F.when(continues, 0).otherwise(1)).withColumn(
        "version",
        F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    versions = versioned.groupBy("user_id", "version").agg(
        F.min_by("subscription_tier", "_first").alias("subscription_tier"),
        F.min("_first.event_timestamp").alias("valid_from"),
        F.sum("_logins").alias("logins"),
    )
    nxt = Window.partitionBy("user_id").orderBy("version")
    return versions.select(
        "user_id",
        "version",
        "subscription_tier",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.lead("valid_from").over(nxt).isNull().alias("is_current"),
        "logins",
    )


def _usage_by_user_attribute(silver: DataFrame, attribute: str, with_feedback: bool) -> DataFrame:
    """Per-day usage grouped by an attribute taken from each user-day's last successful login."""
    login_ok = _et("user_login") & (F.col("login_status") == "success")
    per_user = (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(
            F.max_by(F.col(attribute), F.when(login_ok, _latest_order())).alias(attribute),
            F.count_if(_et("prompt_submitted")).alias("_p"),
            F.count_if(_et("model_response")).alias("_r"),
            _cost_sum(_et("model_response")).alias("_c"),
            F.count_if(_et("feedback")).alias("_f"),
        )
    )
    agg = per_user.groupBy("event_date", attribute).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_p").alias("prompts"),
        F.sum("_r").alias("requests"),
        F.sum("_c").alias("_cost"),
        F.sum("_f").alias("feedback"),
    )
    cols = ["event_date", attribute, "users", "prompts", "requests", _cost_r4_or_zero("_cost").alias("total_cost_usd")]
    if with_feedback:
        cols.append("feedback")
    return agg.select(*cols)


def usage_by_tier(silver: DataFrame) -> DataFrame:
    return _usage_by_user_attribute(silver, "subscription_tier", with_feedback=True)


def usage_by_country(silver: DataFrame) -> DataFrame:
    return _usage_by_user_attribute(silver, "country_code", with_feedback=False)


def hourly_traffic_profile(silver: DataFrame, window: Column) -> DataFrame:
    ev = silver.where(window & F.col("event_timestamp").isNotNull())
    return ev.groupBy(
        utc_weekday("event_timestamp").alias("day_of_week"), utc_hour("event_timestamp").alias("hour"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def error_code_breakdown(silver: DataFrame) -> DataFrame:
    """Failed responses per model-day by status and error code, with their share of all responses."""
    agg = (
        silver.where(_et("model_response"))
        .groupBy("event_date", "model_name", "status", "error_code")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    per_model_day = Window.partitionBy("event_date", "model_name")
    with_total = agg.withColumn("_all", F.sum("failures").over(per_model_day))
    return with_total.where(F.col("status") != "success").select(
        "event_date",
        "model_name",
        "status",
        "error_code",
        "failures",
        pct(F.col("failures"), F.col("_all")).alias("share_pct"),
    )


def latency_anomaly_days(model_perf: DataFrame) -> DataFrame:
    """Model-days whose p95 latency exceeds the prior week's mean by more than 3 standard deviations."""
    w = Window.partitionBy(*MODEL).orderBy(_day_number()).rangeBetween(-7, -1)
    p95 = F.col("p95_latency_ms")
    scored = model_perf.select(
        "event_date",
        *MODEL,
        p95,
        F.count(p95).over(w).alias("_n"),
        F.avg(p95).over(w).alias("baseline_mean"),
        F.stddev_pop(p95).over(w).alias("baseline_sd"),
    )
    flagged = scored.where(
        (F.col("_n") >= 3) & (p95 > F.col("baseline_mean") + F.lit(3.0) * F.col("baseline_sd"))
    )
    return flagged.select(
        "event_date",
        *MODEL,
        p95.cast("double").alias("p95_latency_ms"),
        "baseline_mean",
        "baseline_sd",
        F.when(F.col("baseline_sd") != 0, (p95 - F.col("baseline_mean")) / F.col("baseline_sd")).alias("z_score"),
    )
