"""Encode many strings with a public tokenizer, each distinct string once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

#: Distinct strings that a worker remembers between batches.
REMEMBERED = 1 << 19


def in_a_row(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all strings in a row, and how many each has."""
    length = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum())), length


class DistinctEncoder:
    """Token ids of strings that recur, such as words, by way of a table of those seen.

    ``encode`` gives the ids of an array of strings, see :func:`in_a_row`.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._borders = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The strings' ids in a row, and how many each has."""
        coded = strings.cast(pa.large_string()).dictionary_encode()
        if len(self._known) > REMEMBERED:
            self._forget()
        strings = coded.dictionary.to_pylist()
        place = np.fromiter((self._known.get(s, -1) for s in strings), np.int64, len(strings))
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(self._known) + np.arange(len(new))
            ids, length = self._encode(coded.dictionary.take(pa.array(new)))
            self._known.update((strings[i], int(place[i])) for i in new)
            self._ids = np.concatenate((self._ids, ids))
            self._borders = np.concatenate((self._borders, self._borders[-1] + np.cumsum(length)))
        place = place[coded.indices.to_numpy()]
        start, count = self._borders[place], self._borders[place + 1] - self._borders[place]
        before = np.cumsum(count) - count
        return self._ids[np.repeat(start - before, count) + np.arange(int(count.sum()))], count
