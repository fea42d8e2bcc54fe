"""Why the cost of inference changes from day to day, and how soon a day's cost is final."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.numeric import EXACT_SUM_TYPE, exact_sum
from chatpulse.operators.cleaning import earliest_copy
from chatpulse.operators.reports import SO_FAR

MODEL = ("model_name", "model_provider")


def _micro_dollars(x: Column) -> Column:
    """Round half away from zero to six decimals; what the last bits of a double say doesn't decide a tie."""
    return F.signum(x) * F.floor(F.round(F.abs(x) * 1e6, 3) + 0.5) / 1e6


def cost_change_drivers(silver: DataFrame, rates: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Split each model's cost change since the day before into volume, usage and price effects.

    Volume is what the change in responses alone would have cost, usage what more or fewer tokens per
    response add at the rates of ``rates``, and price is the rest. A model that starts or stops has volume
    effects only; one without a rate has no price effect, and its usage effect is all that volume
    doesn't explain. There is a row for each model and day on which, or before which, it responded.
    """
    both = F.col("prompt_token_count").isNotNull() & F.col("response_token_count").isNotNull()
    tokens = lambda c: F.sum(F.when(both, F.col(c))).cast("double")
    daily = silver.where("event_type = 'model_response'").groupBy("event_date", *MODEL).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(exact_sum("estimated_cost_usd"), F.lit(0.0)).alias("_cost"),
        tokens("prompt_token_count").alias("_in"),
        tokens("response_token_count").alias("_out"),
    )
    at_rates = F.col("_in") / 1000 * F.col("input_usd_per_1k") + F.col("_out") / 1000 * F.col("output_usd_per_1k")
    priced = daily.join(rates.select("model_name", "input_usd_per_1k", "output_usd_per_1k"), "model_name", "left")
    # Each day's figures also count as those before the next day, so no table meets itself.
    figures = [F.col("_n").alias("n"), F.col("_cost").alias("cost"), at_rates.alias("priced")]
    day = lambda offset, side: F.struct(F.date_add("event_date", offset).alias("day"), F.lit(side).alias("side"))
    both_days = priced.select(*MODEL, *figures, F.explode(F.array(day(0, "now"), day(1, "before"))).alias("_d"))
    of = lambda c, side: F.max(F.when(F.col("_d.side") == side, F.col(c)))
    pairs = both_days.groupBy(F.col("_d.day").alias("event_date"), *MODEL).agg(
        *[F.coalesce(of(c, s), F.lit(0)).cast("double").alias(f"{c}_{s}") for c in ("n", "cost") for s in ("now", "before")],
        *[of("priced", s).alias(f"priced_{s}") for s in ("now", "before")],
    )
    n, n0, cost, cost0 = (F.col(c) for c in ("n_now", "n_before", "cost_now", "cost_before"))
    one_sided, growth = (n == 0) | (n0 == 0), F.try_divide(n, n0)
    usage = F.try_divide(F.col("priced_now"), F.when(F.col("priced_before") != 0, F.col("priced_before")))
    effect = lambda other, value: _micro_dollars(F.when(one_sided, other).otherwise(value))
    return pairs.where((F.col("event_date") > first_day) & (F.col("event_date") <= last_day)).select(
        "event_date",
        *MODEL,
        _micro_dollars(cost - cost0).alias("cost_change_usd"),
        effect(cost - cost0, cost0 * (growth - 1)).alias("volume_effect_usd"),
        effect(F.lit(0.0), F.coalesce(cost0 * (usage - growth), cost - cost0 * growth)).alias("usage_effect_usd"),
        effect(F.lit(0.0), cost - cost0 * usage).alias("price_effect_usd"),
    )


def cost_as_known(silver: DataFrame, last_day: Column) -> DataFrame:
    """The responses and cost of each day of use, as they were known on every day from the first arrival on.

    An event that arrived on several days counts on the earliest. ``final_share`` is the share of the
    responses known on ``last_day`` that had arrived.
    """
    once = earliest_copy(silver.select("event_id", "event_date", "event_type", "event_timestamp", "estimated_cost_usd"))
    responses = once.where("event_type = 'model_response' AND event_timestamp IS NOT NULL")
    arrived = responses.groupBy(F.to_date("event_timestamp").alias("usage_date"), "event_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("estimated_cost_usd").try_cast(EXACT_SUM_TYPE)).alias("_cost")
    )
    spans = arrived.groupBy("usage_date").agg(F.min("event_date").alias("_from"), F.sum("_n").alias("_all"))
    days = spans.select("usage_date", "_all", F.explode(F.sequence("_from", last_day)).alias("known_on"))
    known = days.join(arrived.withColumnRenamed("event_date", "known_on"), ["usage_date", "known_on"], "left")
    # A row per calendar day.
    so_far = Window.partitionBy("usage_date").orderBy("known_on").rowsBetween(*SO_FAR)
    total = F.sum("_n").over(so_far)
    return known.select(
        "usage_date",
        "known_on",
        total.alias("responses"),
        F.coalesce(F.sum("_cost").over(so_far).cast("double"), F.lit(0.0)).alias("total_cost_usd"),
        (total / F.col("_all")).alias("final_share"),
    )
