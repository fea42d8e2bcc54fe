"""Retention, conversations, server load and cost changes against reference SQL and small made-up events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatpulse import contract
from chatpulse.operators import behaviour
from chatpulse.operators import costs as cost_operators
from chatpulse.plans import behaviour as jobs
from chatpulse.plans import costs
from tests.oracle import assert_matches

CASES = [
    (jobs.user_retention_cohorts, jobs.USER_RETENTION_COHORTS_SQL),
    (jobs.conversation_turns, jobs.CONVERSATION_TURNS_SQL),
    (jobs.server_load_by_hour, jobs.SERVER_LOAD_BY_HOUR_SQL),
    (jobs.lifecycle_violations, jobs.LIFECYCLE_VIOLATIONS_SQL),
    (costs.cost_change_drivers, costs.COST_CHANGE_DRIVERS_SQL),
    (costs.cost_as_known, costs.COST_AS_KNOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(job(spark, data_dir), data_dir, sql) > 0


def _silver(spark, rows):
    """Made-up clean events with only the given fields set."""
    return spark.createDataFrame([tuple(r.get(c) for c in contract.COLUMNS) for r in rows], contract.SILVER_SCHEMA)


def test_load_counts_responses_begun_in_an_earlier_hour(spark):
    day, at = dt.date(2026, 6, 1), lambda h, m, s=0: dt.datetime(2026, 6, 1, h, m, s)
    response = lambda i, end, latency: {
        "event_id": i, "event_type": "model_response", "event_date": day, "server_id": "s", "event_timestamp": end,
        "total_latency_ms": latency, "queue_wait_ms": 10,
    }
    rows = [
        response("long", at(10, 30), 3_600_000),   # 09:30 to 10:30
        response("a", at(10, 0, 5), 5_000),        # 10:00:00 to 10:00:05
        response("b", at(10, 0, 10), 5_000),       # starts just when "a" returns
        response("c", at(11, 0), 1_000),
    ]
    load = behaviour.server_load_by_hour(_silver(spark, rows)).collect()
    assert {(r["hour_start"].hour, r["responses"], r["peak_in_flight"]) for r in load} == {(9, 1, 1), (10, 3, 2)}


def test_an_id_of_two_event_types_counts_as_the_earlier(spark):
    day = lambda n: dt.date(2026, 6, n)
    response = {"event_type": "model_response", "conversation_id": "c", "event_timestamp": dt.datetime(2026, 6, 2, 9)}
    rows = [
        {"event_id": "a", "event_type": "user_login", "event_date": day(1)},
        {"event_id": "a", "event_date": day(2), **response},
        {"event_id": "b", "event_date": day(2), **response},
    ]
    turns = behaviour.conversation_turns(_silver(spark, rows)).collect()
    assert [(r["event_id"], r["turn"]) for r in turns] == [("b", 1)]


def test_turns_carry_the_columns_of_their_response(spark):
    at = dt.datetime(2026, 6, 1, 9)
    event = lambda i, kind, time, **more: {
        "event_id": i, "event_type": kind, "event_date": at.date(), "conversation_id": "c", "event_timestamp": time, **more,
    }
    # Made-up events; the last response has no time, so it comes last and has no prompt.
    rows = [
        event("p", "prompt_submitted", at, prompt_category="math"),
        event("a", "model_response", at + dt.timedelta(hours=2), model_name="m"),
        event("b", "model_response", None, model_name="n"),
    ]
    turns = behaviour.conversation_turns(_silver(spark, rows))
    found = sorted((r["turn"], r["event_id"], r["model_name"], r["prompt_event_id"]) for r in turns.collect())
    assert found == [(1, "a", "m", "p"), (2, "b", "n", None)]
    # Responses meet what came before in their conversation, and their feedback, but not themselves.
    assert turns._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_cost_changes_split_into_volume_usage_and_price(spark):
    response = lambda i, day, tokens, cost: {
        "event_id": i, "event_type": "model_response", "event_date": dt.date(2026, 6, day), "model_name": "m",
        "model_provider": "api", "prompt_token_count": tokens, "response_token_count": 0, "estimated_cost_usd": cost,
    }
    # Twice the responses, each of three times the tokens, at half the price; then none.
    rows = [response("a", 1, 1000, 2.0), response("b", 2, 3000, 3.0), response("c", 2, 3000, 3.0)]
    rates = spark.createDataFrame([("m", 1.0, 1.0)], "model_name string, input_usd_per_1k double, output_usd_per_1k double")
    days = [F.lit(dt.date(2026, 6, d)) for d in (1, 3)]
    found = sorted(tuple(r)[3:] for r in cost_operators.cost_change_drivers(_silver(spark, rows), rates, *days).collect())
    assert found == [(-6.0, -6.0, 0.0, 0.0), (4.0, 2.0, 8.0, -6.0)]
