"""Report jobs against their reference SQL, on generated and odd data."""

from __future__ import annotations

import pytest

from chatpulse.plans import reports as R
from tests.oracle import assert_matches

CASES = [
    (R.conversation_lifecycle, R.CONVERSATION_LIFECYCLE_SQL, False),
    (R.session_summary, R.SESSION_SUMMARY_SQL, False),
    (R.rolling_7day_model_metrics, R.ROLLING_7DAY_MODEL_METRICS_SQL, False),
    (R.prompt_length_distribution, R.PROMPT_LENGTH_DISTRIBUTION_SQL, False),
    (R.login_outcomes, R.LOGIN_OUTCOMES_SQL, False),
    (R.latency_trend_slope, R.LATENCY_TREND_SLOPE_SQL, False),
    (R.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL, False),
    (R.duplicate_report, R.DUPLICATE_REPORT_SQL, False),
    (R.orphan_feedback, R.ORPHAN_FEEDBACK_SQL, False),
    (R.top_users_range, R.TOP_USERS_RANGE_SQL, True),
    (R.daily_active_users_by_segment, R.DAILY_ACTIVE_USERS_BY_SEGMENT_SQL, False),
    (R.server_error_rates, R.SERVER_ERROR_RATES_SQL, False),
    (R.feedback_by_model, R.FEEDBACK_BY_MODEL_SQL, False),
    (R.feedback_by_prompt_category, R.FEEDBACK_BY_PROMPT_CATEGORY_SQL, False),
    (R.model_cost_day_over_day, R.MODEL_COST_DAY_OVER_DAY_SQL, False),
    (R.latency_breakdown, R.LATENCY_BREAKDOWN_SQL, False),
    (R.user_tier_history, R.USER_TIER_HISTORY_SQL, False),
    (R.usage_by_tier, R.USAGE_BY_TIER_SQL, False),
    (R.usage_by_country, R.USAGE_BY_COUNTRY_SQL, False),
    (R.hourly_traffic_profile, R.HOURLY_TRAFFIC_PROFILE_SQL, False),
    (R.error_code_breakdown, R.ERROR_CODE_BREAKDOWN_SQL, False),
    (R.latency_anomaly_days, R.LATENCY_ANOMALY_DAYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_prompt_attribution_across_days_and_ties(spark):
    import datetime as dt

    from chatpulse import contract
    from chatpulse.operators.reports import attribute_prompt_category

    def ev(eid, etype, ts, cat=None, conv="c1"):
        row = {c: None for c in contract.COLUMNS}
        row.update(event_id=eid, event_type=etype, event_date=dt.date(2026, 6, 2), conversation_id=conv,
                   event_timestamp=ts, prompt_category=cat)
        return row

    t = dt.datetime
    # Events made up for this test.
    rows = [
        ev("p0", "prompt_submitted", t(2026, 6, 1, 23, 59), "coding"),
        ev("r1", "model_response", t(2026, 6, 2, 0, 1)),              # previous day's prompt
        ev("p2", "prompt_submitted", t(2026, 6, 2, 0, 5), "math"),
        ev("p3", "prompt_submitted", t(2026, 6, 2, 0, 5), "writing"),  # same time, greater id wins
        ev("r4", "model_response", t(2026, 6, 2, 0, 5)),              # prompt at equal time counts
        ev("r5", "model_response", t(2026, 6, 1, 8, 0)),              # nothing earlier
        ev("r6", "model_response", None),                              # no timestamp
        ev("r7", "model_response", t(2026, 6, 5, 9, 0)),              # several days later
        ev("q1", "prompt_submitted", t(2026, 6, 3, 1, 0), "research", conv="c2"),
        ev("s1", "model_response", t(2026, 6, 3, 2, 0), conv="c2"),
    ]
    silver = spark.createDataFrame(rows, contract.SILVER_SCHEMA)
    responses = silver.where("event_type = 'model_response'")
    got = {r["_rid"]: r["prompt_category"] for r in attribute_prompt_category(silver, responses).collect()}
    assert got == {"r1": "coding", "r4": "writing", "r5": None, "r6": None, "r7": "writing", "s1": "research"}
