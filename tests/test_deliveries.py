"""Deliveries, erasure, replay and drift against plain recomputations on small data."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from chatpulse import contract
from chatpulse.plans import deliveries as D
from chatpulse.plans import lake as K
from chatpulse.sources.storage import read_stored, table_versions

FIRST_DAYS = "event_date <= '2026-06-04'"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_erasure_replaces_the_feed_in_one_step(spark, scratch_dir):
    # Records made up for this test: user, session and file; some have no user.
    records = [("u", "s", "1"), (None, "s", "2"), ("v", "s", "3"), (None, "t", "4"), (None, None, "5")]
    values = [{"event_date": dt.date(2026, 6, 1), "user_id": u, "session_id": s, "source_file": f} for u, s, f in records]
    feed = spark.createDataFrame([tuple(v.get(c) for c in contract.BRONZE_SCHEMA.names) for v in values], contract.BRONZE_SCHEMA)
    D.store_delivery(spark, feed, scratch_dir, "all")
    D.refresh_changed_days(spark, scratch_dir)
    D.erase_user(spark, scratch_dir, "u")
    assert {r["source_file"] for r in D.read_feed(spark, scratch_dir).collect()} == {"3", "4", "5"}
    assert table_versions(spark, f"{scratch_dir}/feed") == [1, 2]


def test_event_types_are_stored_unchanged(spark, scratch_dir):
    # Documents made up for this test.
    types = ["", "007", " feedback", "feedback", None]
    document = {"event_id": "1", "event_timestamp": None, "schema_version": "2.0"}
    rows = [(dt.date(2026, 6, 1), f"{i}.json", json.dumps(document | {"event_type": t})) for i, t in enumerate(types)]
    K.ingest_landing_job(spark, spark.createDataFrame(rows, "event_date date, file_name string, content string"), scratch_dir)
    stored = read_stored(spark, K.Lake(scratch_dir).bronze).orderBy("file_name")
    assert [r["event_type"] for r in stored.collect()] == types
