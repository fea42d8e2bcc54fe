"""Gold tables and cleaning jobs against their reference SQL, on generated and odd data."""

from __future__ import annotations

import pytest

from chatpulse.plans import cleaning as PC
from chatpulse.plans import gold as PG
from tests.oracle import assert_matches

CASES = [
    (PC.dedup_keep_first, PC.DEDUP_KEEP_FIRST_SQL),
    (PC.clean_events, PC.CLEAN_EVENTS_SQL),
    (PC.silver_metrics, PC.SILVER_METRICS_SQL),
    (PC.derive_event_date, PC.DERIVE_EVENT_DATE_SQL),
    (PC.price_tokens, PC.PRICE_TOKENS_SQL),
    (PC.enum_check, PC.ENUM_CHECK_SQL),
    (PC.required_check, PC.REQUIRED_CHECK_SQL),
    (PC.contract_check, PC.CONTRACT_CHECK_SQL),
    (PC.silver_quarantine, PC.SILVER_QUARANTINE_SQL),
    (PG.model_perf, PG.MODEL_PERF_SQL),
    (PG.user_activity, PG.USER_ACTIVITY_SQL),
    (PG.conversation_stats, PG.CONVERSATION_STATS_SQL),
    (PG.prompt_analytics, PG.PROMPT_ANALYTICS_SQL),
    (PG.feedback_summary, PG.FEEDBACK_SUMMARY_SQL),
    (PG.feedback_categories, PG.FEEDBACK_CATEGORIES_SQL),
    (PG.latest_tier, PG.LATEST_TIER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_matches(job(spark, data_dir), data_dir, sql)
    assert n > 0
