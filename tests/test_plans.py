"""Physical plan checks: partition pruning, no join in user activity, no Python in gold plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatpulse.operators import analytics as A
from chatpulse.plans import cleaning as PC
from chatpulse.plans import dashboard as D
from chatpulse.plans import gold as PG


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_prunes_partitions(spark, sf001):
    plan = _plan(D.model_perf_trend(spark, sf001, "2026-06-10", "2026-06-12"))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "2026-06-10" in plan and "2026-06-12" in plan


def test_single_day_prunes_partitions_through_the_quantile_window(spark, sf001):
    plan = _plan(D.model_perf_day(spark, sf001, "2026-06-10"))
    assert "(event_date#" in plan and "= 2026-06-10)" in plan.split("PartitionFilters")[1]


def test_user_activity_is_one_aggregate_without_joins(spark, sf001):
    plan = _plan(PG.user_activity(spark, sf001))
    assert "Join" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(PG.prompt_analytics(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "response_id" not in schema and "prompt_char_count" in schema


def test_no_python_in_gold_and_dashboard_plans(spark, sf001):
    for df in (
        PG.model_perf(spark, sf001),
        PG.user_activity(spark, sf001),
        D.daily_kpis(spark, sf001),
        D.latency_heatmap(spark, sf001),
        D.feedback_by_latency(spark, sf001),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_checks_read_only_the_columns_they_judge(spark, sf001):
    for check in (PC.enum_check, PC.required_check, PC.contract_check, PC.silver_metrics, PC.silver_quarantine):
        plan = _plan(check(spark, sf001))
        assert "response_token_count" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_newest_events_are_found_without_reading_old_days(spark, sf001):
    silver = PC.clean_events_of(spark, sf001)
    newest = PC.newest_clean_events(spark, sf001, 100, F.lit(True))
    assert len(newest.inputFiles()) < len(silver.inputFiles()) / 3
    for event_type, n in ((None, 1), (None, 3000), ("feedback", 40), ("feedback", 10**6), ("no such type", 5)):
        found = D.recent_events(spark, sf001, event_type, n).select("event_date", "event_id").collect()
        assert found == A.recent_events(silver, event_type, n).select("event_date", "event_id").collect()


def test_a_late_delivery_can_hold_the_newest_event(spark, sf0001, scratch_dir):
    # Made up for the test: the first arrival day gets one event of the far future.
    feed = spark.read.parquet(f"{sf0001}/telemetry_events.parquet").where("event_date <= '2026-06-12'")
    one = PC.clean_events_of(spark, sf0001).where("event_date = '2026-06-01'").first()["event_id"]
    time = F.when((F.col("event_id") == one) & (F.col("event_date") == "2026-06-01"), "2027-01-01T00:00:00Z")
    feed.withColumn("event_timestamp", F.coalesce(time, "event_timestamp")).write.parquet(f"{scratch_dir}/telemetry_events.parquet")
    found = D.recent_events(spark, scratch_dir, n=3).collect()
    assert found[0]["event_id"] == one and len(found) == 3
