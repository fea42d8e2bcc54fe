"""Input that once stopped a job or lost rows: folders of files, wrong clocks, repeated keys, huge costs."""

from __future__ import annotations

import datetime as dt
import json

from chatpulse import contract
from chatpulse.functions.numeric import exact_sum
from chatpulse.functions.timecols import is_iso_datetime
from chatpulse.plans import cleaning
from chatpulse.sources.storage import FileStore
from chatpulse.streaming.feed import dedup_within_watermark, feed_stream


def _feed(spark, rows):
    """Made-up feed records with only the given fields set."""
    names = contract.BRONZE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], contract.BRONZE_SCHEMA)


def test_dedup_survives_a_wrong_clock_and_missing_ids(spark, scratch_dir):
    day = dt.date(2026, 6, 1)
    event = lambda i, at, name: {"event_id": i, "event_timestamp": at, "event_date": day, "source_file": name}
    batches = [
        [event("future", "2099-01-01T00:00:00Z", "1")],
        [event("a", "2026-06-01T10:00:00Z", "2"), event(None, None, "3"), event(None, None, "4")],
        [event("b", "2026-06-01T09:00:00Z", "5"), event("a", "2026-06-01T10:00:00Z", "6")],
    ]
    for rows in batches:
        _feed(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    query = (
        dedup_within_watermark(feed_stream(spark, f"{scratch_dir}/feed", max_files=1))
        .writeStream.format("parquet")
        .option("path", f"{scratch_dir}/out")
        .option("checkpointLocation", f"{scratch_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    ids = [r["event_id"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert sorted(map(str, ids)) == ["None", "None", "a", "b", "future"]


def test_a_cost_beyond_the_exact_type_does_not_stop_a_sum(spark):
    costs = spark.createDataFrame([(1.5,), (1e22,), (None,)], "c double")
    assert costs.select(exact_sum("c")).first()[0] == 1.5


def test_a_trailing_line_break_is_no_part_of_a_time(spark):
    times = spark.createDataFrame([("2026-06-01T10:00:00Z",), ("2026-06-01T10:00:00Z\n",)], "t string")
    assert [r[0] for r in times.select(is_iso_datetime("t")).collect()] == [True, False]


def test_a_large_feed_is_cleaned_without_sorting_it_before_the_shuffle(spark):
    login = {f: next(iter(contract.ENUMS.get(f, ["x"]))) for f in contract.REQUIRED["user_login"]}
    event = lambda i, file: login | {
        "event_id": i, "event_type": "user_login", "event_date": dt.date(2026, 6, 1), "source_file": file, "session_id": file
    }
    few = [event(str(i // 2), f"{i}.json") for i in range(2400)] + [event(None, "none.json")]
    often = [event("often", f"{i:02d}.json") for i in range(40)]
    rows = lambda df: sorted(map(str, df.collect()))
    for records in (few, few + often, few[-1:]):
        feed = _feed(spark, records)
        assert rows(cleaning.C.clean_feed(feed)) == rows(cleaning.C.clean_events(feed))
    plan = cleaning.C.clean_feed(_feed(spark, few))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[-1]
