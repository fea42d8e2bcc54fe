"""Earlier versions of stored tables, what changed between them, and files that deviate from the contract."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from pathlib import Path

from chatpulse import contract
from chatpulse.plans import deliveries as D
from chatpulse.plans import lake as K
from chatpulse.plans import versions as V
from chatpulse.sources.storage import remove_replaced

FIRST, SECOND = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def _rows(df):
    return sorted(map(str, df.collect()))


def _silver(spark, rows):
    """Made-up clean events with only the given fields set."""
    return spark.createDataFrame([tuple(r.get(c) for c in contract.BRONZE_COLUMNS) for r in rows], contract.BRONZE_SCHEMA)


def test_compare_rows_tells_added_removed_and_changed(spark):
    schema = "day int, name string, a int, b string"
    before = spark.createDataFrame([(1, "same", 1, None), (1, None, 1, "x"), (1, "gone", 1, "x")], schema)
    after = spark.createDataFrame([(1, "same", 1, None), (1, None, None, "y"), (2, "new", 1, "x")], schema)
    found = {tuple(r) for r in V.compare_rows(before, after, ["day", "name"]).collect()}
    assert found == {(1, None, "changed", "a,b"), (1, "gone", "removed", None), (2, "new", "added", None)}


def test_versions_and_changes_of_two_deliveries(spark, scratch_dir):
    feedback = lambda i, day, stars: {
        "event_id": i, "event_type": "feedback", "event_date": day, "event_timestamp": f"{day}T10:00:00Z", "source_file": i,
        "schema_version": "2.0", "user_id": "u", "session_id": "s", "conversation_id": "c", "response_id": "r",
        "feedback_type": "star_rating", "rating_value": stars,
    }
    D.store_delivery(spark, _silver(spark, [feedback("a", FIRST, 4), feedback("b", SECOND, 4)]), scratch_dir, "one")
    D.refresh_changed_days(spark, scratch_dir)
    since = V.gold_versions(spark, scratch_dir)
    assert V.gold_changes(spark, scratch_dir, since).isEmpty()
    D.store_delivery(spark, _silver(spark, [feedback("c", SECOND, 2)]), scratch_dir, "two")
    D.refresh_changed_days(spark, scratch_dir)
    changes = V.gold_changes(spark, scratch_dir, since).where("table_name = 'feedback_summary'").collect()
    assert [(r["event_date"], r["change"]) for r in changes] == [(SECOND, "changed")]
    assert "avg_rating" in changes[0]["changed_columns"] and "count" in changes[0]["changed_columns"]

    history = {(r["version"], r["event_date"].day, r["silver_rows"]) for r in V.silver_history(spark, scratch_dir).collect()}
    assert history == {(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 2)}
    remove_replaced(spark, K.Lake(scratch_dir).silver, keep=1)
    kept = {(r["version"], r["event_date"].day, r["silver_rows"]) for r in V.silver_history(spark, scratch_dir).collect()}
    assert kept == {(2, 1, 1), (2, 2, 2)}


def test_badly_encoded_files_are_quarantined_byte_for_byte(spark, scratch_dir):
    document = json.dumps({k: "caf\u00e9" for k in contract.ENVELOPE_KEYS}, ensure_ascii=False)
    # The second file is made up to be in Latin-1.
    files = {"a.json": document.encode(), "b.json": document.encode("latin-1"), "c.json": b"", "d.json": b"\xff[]"}
    folder = Path(scratch_dir) / "landing" / str(FIRST)
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    found = {r["file_name"]: r for r in K.ingest_landing_folder(spark, str(folder.parent), f"{scratch_dir}/lake").collect()}
    outcomes = {"a.json": "accepted", "b.json": "invalid_encoding", "c.json": "malformed_json", "d.json": "invalid_encoding"}
    assert {name: r["outcome"] for name, r in found.items()} == outcomes
    for name, content in files.items():
        assert (found[name]["size_bytes"], found[name]["sha256"]) == (len(content), hashlib.sha256(content).hexdigest())
