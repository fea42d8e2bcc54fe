"""Write jobs: round trips, manifest counts, idempotent reruns and day isolation."""

from __future__ import annotations

import datetime as dt
import os
from chatpulse.plans import lake as K
from chatpulse.sources.storage import read_stored


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_version_routing_accepts_legacy_and_rejects_unknown(spark, scratch_dir):
    import json

    # Documents made up for this test.
    legacy = json.dumps({"event_id": "e1", "event_type": "feedback", "timestamp": "2026-06-01T00:00:00Z",
                         "schema_version": "1.0", "feedback_rating": 4})
    future = json.dumps({"event_id": "e2", "event_type": "feedback", "event_timestamp": "2026-06-01T00:00:00Z",
                         "schema_version": "9.9"})
    rows = [(dt.date(2026, 6, 1), "a.json", legacy), (dt.date(2026, 6, 1), "b.json", future)]
    df = spark.createDataFrame(rows, "event_date date, file_name string, content string")
    root = os.path.join(scratch_dir, "lake")
    metrics = {r["outcome"]: r["files"] for r in K.ingest_landing_job(spark, df, root, route_versions=True).collect()}
    assert metrics == {"accepted": 1, "unknown_schema_version": 1}
    bronze = read_stored(spark, f"{root}/bronze").collect()
    assert [r["event_id"] for r in bronze] == ["e1"]
    assert json.loads(bronze[0]["content"])["rating_value"] == "4"


def _day_files(root, day):
    found = {}
    for dirpath, _, files in os.walk(root):
        if f"event_date={day}" in dirpath and "/_" not in dirpath:
            for f in files:
                p = os.path.join(dirpath, f)
                found[p] = (os.path.getsize(p), os.path.getmtime(p))
    return found
