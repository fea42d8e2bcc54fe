"""Dashboard queries against their reference SQL (ordered where the query defines an order)."""

from __future__ import annotations

import pytest

from chatpulse.plans import dashboard as D
from tests.oracle import assert_matches

CASES = [
    (D.model_perf_day, D.MODEL_PERF_DAY_SQL, True),
    (D.top_users_day, D.TOP_USERS_DAY_SQL, True),
    (D.conversation_stats_day, D.CONVERSATION_STATS_DAY_SQL, True),
    (D.prompt_analytics_day, D.PROMPT_ANALYTICS_DAY_SQL, True),
    (D.feedback_summary_day, D.FEEDBACK_SUMMARY_DAY_SQL, True),
    (D.feedback_categories_day, D.FEEDBACK_CATEGORIES_DAY_SQL, True),
    (D.model_perf_trend, D.MODEL_PERF_TREND_SQL, True),
    (D.model_reliability, D.MODEL_RELIABILITY_SQL, True),
    (D.top_user_days, D.TOP_USER_DAYS_SQL, True),
    (D.feedback_trend, D.FEEDBACK_TREND_SQL, True),
    (D.daily_kpis, D.DAILY_KPIS_SQL, True),
    (D.latency_heatmap, D.LATENCY_HEATMAP_SQL, True),
    (D.feedback_by_latency, D.FEEDBACK_BY_LATENCY_SQL, True),
    (D.recent_events, D.RECENT_EVENTS_SQL, True),
    (D.recent_feedback, D.RECENT_FEEDBACK_SQL, True),
    (D.available_dates, D.AVAILABLE_DATES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ordered=ordered)
