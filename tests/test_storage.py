"""Tables with replaceable partitions: what readers see during, after and without a whole write."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from chatpulse.sources import storage as S

FIRST, SECOND = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def _rows(df):
    return sorted((r["event_date"].day, r["n"]) for r in df.collect())


def _table(spark, rows):
    return spark.createDataFrame(rows, "event_date date, n int")


@pytest.fixture()
def path(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    S.replace_days(spark, _table(spark, [(FIRST, 1), (FIRST, 2), (SECOND, 3)]), table, [FIRST, SECOND])
    return table


def test_readers_see_a_day_before_or_after_its_replacement(spark, path):
    reading = S.read_stored(spark, path)
    S.replace_days(spark, _table(spark, [(FIRST, 9)]), path, [FIRST])
    assert _rows(reading) == [(1, 1), (1, 2), (2, 3)]
    assert _rows(S.read_stored(spark, path)) == [(1, 9), (2, 3)]


def test_a_stopped_write_is_not_read_and_can_be_repeated(spark, path, monkeypatch):
    def stop(self, path, text):
        raise KeyboardInterrupt

    new = _table(spark, [(FIRST, 9)])
    with monkeypatch.context() as patched:
        patched.setattr(S.FileStore, "create_whole", stop)
        with pytest.raises(KeyboardInterrupt):
            S.replace_days(spark, new, path, [FIRST])
    assert _rows(S.read_stored(spark, path)) == [(1, 1), (1, 2), (2, 3)]
    leftovers = S.replaced_folders(spark, path)
    assert len(leftovers) == 1
    S.replace_days(spark, new, path, [FIRST])
    assert _rows(S.read_stored(spark, path)) == [(1, 9), (2, 3)]
    unused = S.replaced_folders(spark, path)
    assert len(unused) == 2 and set(leftovers) < set(unused)
    assert S.remove_replaced(spark, path, keep=1) == unused
    assert S.replaced_folders(spark, path) == [] == S.remove_replaced(spark, path, keep=1)
    assert _rows(S.read_stored(spark, path)) == [(1, 9), (2, 3)]


def test_a_day_without_rows_is_absent_or_an_empty_file(spark, path):
    none = _table(spark, [])
    S.replace_days(spark, none, path, [FIRST])
    assert _rows(S.read_stored(spark, path)) == [(2, 3)]
    S.replace_days(spark, none, path, [FIRST, SECOND], empty=none)
    stored = S.read_stored(spark, path)
    assert stored.count() == 0 and set(stored.columns) == {"event_date", "n"} and len(stored.inputFiles()) == 2
    S.replace_days(spark, none, path, [FIRST, SECOND])
    assert S.read_stored(spark, path) is None
    assert S.read_stored(spark, path, none.schema).count() == 0


def _size(path):
    return sum(f.stat().st_size for f in Path(path).rglob("*") if f.is_file())


def test_disk_use_stays_flat_and_kept_versions_can_be_read(spark, path):
    sizes = []
    for n in range(5):
        S.replace_days(spark, _table(spark, [(FIRST, 10 + n)]), path, [FIRST])
        S.remove_replaced(spark, path, keep=2)
        sizes.append(_size(path))
    assert max(sizes[1:]) - min(sizes[1:]) < 100
    assert S.table_versions(spark, path) == [5, 6]
    assert _rows(S.read_stored(spark, path, version=5)) == [(1, 13), (2, 3)]
    assert _rows(S.read_stored(spark, path)) == [(1, 14), (2, 3)]


def test_versions_replaced_a_moment_ago_stay(spark, path):
    S.replace_days(spark, _table(spark, [(FIRST, 9)]), path, [FIRST])
    assert S.remove_replaced(spark, path, keep=1, seconds=600) == []
    assert S.table_versions(spark, path) == [1, 2]


def test_files_of_other_processes_are_listed_but_not_deleted(spark, path, monkeypatch):
    monkeypatch.setattr(S, "_own_builds", set())
    monkeypatch.setattr(S, "_own_versions", set())
    S.replace_days(spark, _table(spark, [(FIRST, 9)]), path, [FIRST])
    assert S.remove_replaced(spark, path, keep=1) == []
    assert len(S.replaced_folders(spark, path)) == 1


def test_opening_a_table_costs_the_same_after_many_writes(spark, path, monkeypatch):
    first = Path(S._version_file(path, 1))
    for version in range(2, 10_001):
        copy = Path(S._version_file(path, version))
        copy.parent.mkdir(parents=True, exist_ok=True)
        copy.write_bytes(first.read_bytes())
    seen, names = [], S.FileStore.names

    def counted(self, folder):
        seen.extend(found := names(self, folder))
        return found

    monkeypatch.setattr(S.FileStore, "names", counted)
    assert S.newest_version(spark, path) == 10_000
    assert len(seen) <= 400
    assert _rows(S.read_stored(spark, path)) == [(1, 1), (1, 2), (2, 3)]


def test_a_write_builds_on_one_that_was_faster(spark, path, monkeypatch):
    create, raced = S.FileStore.create_whole, []

    def slow(self, file, text):
        if not raced:
            raced.append(file)
            S.replace_days(spark, _table(spark, [(SECOND, 7)]), path, [SECOND])
        return create(self, file, text)

    monkeypatch.setattr(S.FileStore, "create_whole", slow)
    S.replace_days(spark, _table(spark, [(FIRST, 9)]), path, [FIRST])
    assert _rows(S.read_stored(spark, path)) == [(1, 9), (2, 7)]
