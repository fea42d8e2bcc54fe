"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts stay in the Arrow buffer that Spark sends. Word borders come from a table of separator bytes,
and hashes of words and of runs of words from differences of running sums, so no Python code runs
per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, to keep the arrays small; a longer text is handled alone.
PIECE_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All of ASCII but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Words:
    """``data`` holds the texts' bytes; word ``i`` is ``data[starts[i]:ends[i]]`` of text ``text[i]``.

    ``offsets`` are the texts' borders in ``data``, ``first`` their borders among the words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take ``PIECE_BYTES`` at most, or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.cumsum(size), 0
        while start < len(size):
            limit = PIECE_BYTES + (total[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(total, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row and their borders. Null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, borders, data = texts.buffers()
    offsets = np.frombuffer(borders, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Split at the bytes marked in ``separators``; with ``lower``, A-Z become a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[offsets], after[offsets] = False, False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[starts[i]:ends[i]]``, alike wherever an equal span lies."""
    global _powers
    if _powers.shape[1] <= len(values):
        steps = np.ones((2, 2 * len(values) + 1), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0, : len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(BYTE_VALUES[words.data], words.starts, words.ends)


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and the index of each run's first word.

    With ``short``, a text of fewer words, but not none, is one run.
    """
    count = np.diff(words.first)
    at = np.arange(len(words.starts))
    end = at + size
    whole = end <= words.first[1:][words.text]
    if short:
        few = (at == words.first[:-1][words.text]) & (count[words.text] < size)
        end = np.where(few, words.first[1:][words.text], end)
        whole |= few
    at, end = at[whole], end[whole]
    return span_hashes(word_hashes(words), at, end), at


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends, text = words.starts[keep], words.ends[keep], words.text[keep]
    follows = np.append(text[1:] == text[:-1], False)[: len(text)]
    length = ends - starts + follows
    stop = np.cumsum(length)
    out = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
    letters = np.ones(len(out), bool)
    letters[stop[follows] - 1] = False
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    out[letters] = words.data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
    borders = np.concatenate(([0], stop))[np.searchsorted(text, np.arange(len(words.offsets)))]
    joined = pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(out)])
    return joined.cast(pa.string())
