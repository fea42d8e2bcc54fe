"""A wavelet matrix: a sequence of token ids as bit-planes that can be searched as they lie.

Plane by plane from the highest bit, the ids are split stably: those with a 0 first, those with a 1
after them. Only the bits are kept, as many planes as the largest id needs, with a count of ones
before every block. ``rank`` and ``select`` on the planes then read an id at any place, count an id
before any place and find all its places, without unpacking the file.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WVM1"
HEADER = struct.Struct("<4sIQQQ")
BLOCK_BYTES = 64

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """``n`` ids in ``planes`` (packed bits, highest first), with ``zeros`` in each."""

    def __init__(self, n: int, planes: np.ndarray, before: np.ndarray, zeros: np.ndarray):
        self.n, self.planes, self.before, self.zeros = n, planes, before, zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n = len(ids)
        depth = max(1, int(ids.max()).bit_length() if n else 1)
        width = -(-n // (8 * BLOCK_BYTES)) * BLOCK_BYTES
        planes = np.zeros((depth, width), np.uint8)
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for k in range(depth):
            on = ids & ids.dtype.type(1 << (depth - 1 - k)) != 0
            packed = np.packbits(on, bitorder="little")
            planes[k, : len(packed)] = packed
            ids = np.concatenate((ids[~on], ids[on]))
        counts = _ONES[planes].reshape(depth, -1, BLOCK_BYTES).sum(axis=2, dtype=np.uint32)
        before = np.zeros((depth, counts.shape[1] + 1), np.uint32)
        np.cumsum(counts, axis=1, out=before[:, 1:])
        return cls(n, planes, before, n - before[:, -1].astype(np.int64))

    def _bits(self, k: int) -> np.ndarray:
        return np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)

    def _rank(self, k: int, place: int) -> int:
        """Ones of plane ``k`` before ``place``."""
        block, byte = place // (8 * BLOCK_BYTES), place // 8
        ones = int(self.before[k, block]) + int(_ONES[self.planes[k, block * BLOCK_BYTES : byte]].sum())
        return ones + int(_ONES[self.planes[k, byte] & ((1 << place % 8) - 1)] if place % 8 else 0)

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for k in range(len(self.planes)):
            on = int(self.planes[k, place // 8]) >> place % 8 & 1
            ones = self._rank(k, place)
            place = int(self.zeros[k]) + ones if on else place - ones
            value = value << 1 | on
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        low, high, depth = 0, end, len(self.planes)
        if token >> depth:
            return 0, 0
        for k in range(depth):
            ones = self._rank(k, low), self._rank(k, high)
            if token >> (depth - 1 - k) & 1:
                low, high = (int(self.zeros[k]) + x for x in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs, or occurs before place ``end``."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def places(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        low, high = self._range(token, self.n)
        at, depth = np.arange(low, high), len(self.planes)
        for k in reversed(range(depth)) if len(at) else ():
            if token >> (depth - 1 - k) & 1:
                at = np.flatnonzero(self._bits(k))[at - int(self.zeros[k])]
            else:
                at = np.flatnonzero(~self._bits(k))[at]
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        depth = len(self.planes)
        out = np.zeros(self.n, np.uint16 if depth <= 16 else np.uint32)
        for k in reversed(range(depth)):
            on, below = self._bits(k), out
            below[int(self.zeros[k]) :] |= below.dtype.type(1 << (depth - 1 - k))
            out = np.empty_like(below)
            out[~on], out[on] = below[: int(self.zeros[k])], below[int(self.zeros[k]) :]
        return out.astype(np.uint32)


def dump_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: header, document ids (int64), tokens per document (int64), zeros, counts, planes."""
    m = WaveletMatrix.build(ids)
    head = HEADER.pack(MAGIC, len(m.planes), m.n, len(doc_ids), m.planes.shape[1])
    parts = (doc_ids.astype("<i8"), lengths.astype("<i8"), m.zeros.astype("<i8"), m.before.astype("<u4"), m.planes)
    return b"".join([head, *(p.tobytes() for p in parts)])


def load_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, tokens per document and the matrix, as views of the file's bytes."""
    magic, depth, n, n_docs, width = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    at = HEADER.size

    def take(kind: str, *shape: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, int(np.prod(shape)), at).reshape(shape)
        at += out.nbytes
        return out

    doc_ids, lengths, zeros = take("<i8", n_docs), take("<i8", n_docs), take("<i8", depth)
    before = take("<u4", depth, width // BLOCK_BYTES + 1)
    return doc_ids, lengths, WaveletMatrix(n, take("u1", depth, width), before, zeros)
