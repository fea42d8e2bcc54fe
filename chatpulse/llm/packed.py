"""Sorted keys with numbers, packed into few bytes, and counted over the whole cluster by bucket.

Tasks send one row per bucket instead of one per key. A bucket's rows meet in one task, so whoever deals
keys into buckets sees to it that none gets too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: ``keys`` and ``numbers`` hold ``n`` values each, keys in order.
PACKED = "bucket long, n long, keys binary, numbers binary"

#: A task passes on what it has counted when it holds this many keys.
HELD_KEYS = 1 << 22


def squeeze(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, all first bytes first, as high bytes are mostly alike."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def pack_keys(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unsqueeze(data, n, np.uint64), dtype=np.uint64)


def by_bucket(buckets: np.ndarray, keys: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Packed rows for keys in order and their numbers."""
    order = np.argsort(buckets, kind="stable")
    buckets, keys, numbers = buckets[order], keys[order], numbers[order]
    borders = np.concatenate(([0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]))
    for a, b in zip(borders[:-1], borders[1:]):
        if b > a:
            yield int(buckets[a]), int(b - a), pack_keys(keys[a:b]), squeeze(numbers[a:b])


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its numbers."""
    keys, numbers = (np.concatenate(parts) for parts in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "n", "keys", "numbers"])


def _count(keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], deal: Callable[[np.ndarray], np.ndarray]):
    def run(batches):
        held, size = [], 0
        for keys in keys_of(batches):
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
            if size >= HELD_KEYS:
                held = [_summed(held)]
                size = len(held[0][0])
                if size >= HELD_KEYS // 2:
                    yield _rows(list(by_bucket(deal(held[0][0]), *held[0])))
                    held, size = [], 0
        if size:
            keys, counts = _summed(held)
            yield _rows(list(by_bucket(deal(keys), keys, counts)))

    return run


def _merge(batches):
    bucket, held = None, []
    whole = lambda: _rows([(bucket, len(held[0][0]), pack_keys(held[0][0]), squeeze(held[0][1]))])
    for batch in batches:
        for b, n, keys, numbers in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
            if b != bucket and held:
                held = [_summed(held)]
                yield whole()
                held = []
            bucket = b
            held.append((unpack_keys(keys, n), unsqueeze(numbers, n, np.int64)))
    if held:
        held = [_summed(held)]
        yield whole()


def count_keys(rows: DataFrame, keys_of, deal) -> DataFrame:
    """How often each 64-bit key occurs, one packed row per bucket.

    ``keys_of`` turns a task's record batches into arrays of keys, ``deal`` keys into bucket numbers.
    """
    dealt = rows.mapInArrow(_count(keys_of, deal), PACKED)
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge, PACKED)
