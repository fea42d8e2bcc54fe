"""Compress vectors to one byte per part: the number of the nearest entry in the part's codebook.

Components become whole numbers, so sums and distances are exact and every run gives the same codes.
Codebooks start from the first vectors and are refined a few times: each part goes to its nearest entry,
then each entry moves to the mean of its parts. Only sums per entry leave the tasks.

The nearest entry is found by Orchard's search. Each entry has a list of all others by distance. A part
starts at some entry and goes down its list; at a nearer entry it jumps to that entry's list. By the
triangle inequality nothing farther from the entry than twice the part's own distance can be nearer, so
the search ends there. Entries seen before are marked and not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.joins import join_small
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import read_table

#: A component x becomes floor(SCALE * x), held between -LARGEST and LARGEST.
SCALE, LARGEST = 1024, 1 << 26

#: Entries of a list that a part looks at before it looks at all the others.
FIRST_LOOK = 64


@dataclass(frozen=True)
class Codebooks:
    """``entries[k]`` holds, for part position ``k``, a row of whole numbers per entry."""

    entries: list[np.ndarray]

    @property
    def borders(self) -> np.ndarray:
        """Where the parts of a vector begin and end."""
        return np.cumsum([0, *(e.shape[1] for e in self.entries)])

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        numbers = ",".join(str(x) for entries in self.entries for x in entries.ravel().tolist())
        return hashlib.sha256(numbers.encode()).hexdigest()


def _exact_kind(points: np.ndarray) -> type:
    """Doubles, which multiply much faster, if they hold all squared distances between points exactly."""
    most = int(np.abs(points).max(initial=0))
    return np.float64 if 4 * most**2 * max(points.shape[1], 1) < 2**53 else np.int64


class EntrySearch:
    """Finds the nearest of a codebook's entries for many points; ties go to the lower number."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        kind = _exact_kind(entries)
        own, e = (entries**2).sum(axis=1), entries.astype(kind)
        apart = own[:, None] + own - (2 * e @ e.T).astype(np.int64)
        self._lists = np.argsort(apart, axis=1, kind="stable")
        self._apart = np.take_along_axis(apart, self._lists, axis=1)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and the squared distance to it."""
        kind = np.float64 if _exact_kind(points) == _exact_kind(self._entries) == np.float64 else np.int64
        state = _Walk(points.astype(kind), self._entries.astype(kind), self._lists, self._apart)
        active = np.arange(len(points))
        while len(active):
            active = active[np.argsort(state.best[active], kind="stable")]
            borders = [0, *(np.flatnonzero(np.diff(state.best[active])) + 1), len(active)]
            active = np.concatenate([state.down_the_list(active[a:b]) for a, b in zip(borders, borders[1:])])
        return state.best, state.distance.astype(np.int64)


class _Walk:
    """Points on their way: the entry where each is, its squared distance, and the entries it has seen."""

    def __init__(self, points: np.ndarray, entries: np.ndarray, lists: np.ndarray, apart: np.ndarray):
        self._points, self._twice, self._lists, self._apart = points, 2 * entries.T, lists, apart
        self._own, self._entry_own = (points**2).sum(axis=1), (entries**2).sum(axis=1)
        self.best = np.zeros(len(points), np.int64)
        self.distance = self._own + self._entry_own[0] - points @ self._twice[:, 0]
        self._seen = np.zeros((len(points), len(entries)), bool)
        self._seen[:, 0] = True

    def down_the_list(self, group: np.ndarray) -> np.ndarray:
        """Take points at one entry down its list; return those that jumped to a nearer entry."""
        entry, jumped, start = self.best[group[0]], [], 0
        for stop in (FIRST_LOOK, self._lists.shape[1]):
            end = min(stop, int(self._apart[entry].searchsorted(4 * self.distance[group].max(), "right")))
            listed = self._lists[entry, start:end]
            listed = listed[~self._seen[group].all(axis=0)[listed]]
            if len(listed):
                listed.sort()
                squares = self._entry_own[listed] - self._points[group] @ self._twice[:, listed]
                self._seen[group[:, None], listed] = True
                place = squares.argmin(axis=1)
                near, found = squares[np.arange(len(group)), place] + self._own[group], listed[place]
                nearer = (near < self.distance[group]) | ((near == self.distance[group]) & (found < entry))
                moved = group[nearer]
                self.best[moved], self.distance[moved] = found[nearer], near[nearer]
                jumped.append(moved)
                group = group[~nearer]
            if end < stop or not len(group):
                break
            start = stop
        return np.concatenate(jumped) if jumped else group[:0]


def integer_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by whole numbers; rows go whose vector is null, empty or not finite throughout."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    kept = vectors.where(F.forall(column, finite) & (F.size(column) > 0))
    return kept.withColumn(column, F.transform(column, whole))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["vector"].flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _sums(codebooks: Codebooks):
    """Per part position and entry: how many parts are nearest to it, and their sum."""

    def run(batches):
        borders, searches = codebooks.borders, [EntrySearch(e) for e in codebooks.entries]
        count = [np.zeros(len(e), np.int64) for e in codebooks.entries]
        total = [np.zeros(e.shape, np.int64) for e in codebooks.entries]
        for _, block in _blocks(batches, borders[-1]):
            for k, search in enumerate(searches):
                part = block[:, borders[k] : borders[k + 1]]
                best, _ = search(part)
                count[k] += np.bincount(best, minlength=len(count[k]))
                np.add.at(total[k], best, part)
        for k in range(len(searches)):
            used = np.flatnonzero(count[k])
            widest = max(t.shape[1] for t in total)
            sums = np.pad(total[k][used], ((0, 0), (0, widest - total[k].shape[1])))
            columns = [np.full(len(used), k), used, count[k][used], *sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *(f"s{j}" for j in range(widest))])

    return run


def fit_codebooks(vectors: DataFrame, vec_id: str, column: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks for vectors of whole numbers (see :func:`integer_vectors`).

    The first vector by id gives the length; others of that length count. The first ``entries``
    vectors give the first codebooks, equal ids in order of their components and null ids last. Fewer
    vectors give fewer entries, none give empty ones. An entry that no part is nearest to stays.
    """
    ordered = vectors.select(F.col(vec_id).alias("id"), F.col(column).alias("vector")).orderBy(F.col("id").asc_nulls_last(), "vector")
    first = ordered.limit(1).collect()
    width = len(first[0]["vector"]) if first else 0
    rows = ordered.where(F.size("vector") == width).limit(entries).collect()
    start = np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), width)
    cuts = [k * width // parts for k in range(parts + 1)]
    books = Codebooks([start[:, a:b].copy() for a, b in zip(cuts, cuts[1:])])
    same = vectors.where(F.size(column) == width).select(F.col(column).alias("vector"))
    sums = [f"s{j}" for j in range(max(np.diff(cuts)))]
    for _ in range(rounds if len(start) else 0):
        partial = same.mapInArrow(_sums(books), ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums]))
        # As many rows as the codebooks have entries.
        means = partial.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).collect()
        books = Codebooks([e.copy() for e in books.entries])
        for row in means:
            entry = books.entries[row["part"]][row["entry"]]
            entry[:] = np.array(row[3 : 3 + len(entry)], np.int64) // row["n"]
    return books


def _codes(codebooks: Codebooks):
    def run(batches):
        borders, searches = codebooks.borders, [EntrySearch(e) for e in codebooks.entries]
        for batch, block in _blocks(batches, borders[-1]):
            found = [search(block[:, borders[k] : borders[k + 1]]) for k, search in enumerate(searches)]
            code = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(sum(d for _, d in found))],
                ["row", "code", "error"],
            )

    return run


def encode_vectors(vectors: DataFrame, column: str, codebooks: Codebooks) -> DataFrame:
    """Replace a column of whole-number vectors by ``code`` (a byte per part) and ``error``.

    ``error`` is the squared distance between the vector and the one that its code stands for. Vectors of
    another length than the codebooks' are left out; columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in (column, "code", "error")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    rows = vectors.where(F.size(column) == int(codebooks.borders[-1])).select(row, F.col(column).alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_codes(codebooks), f"row {kind}, code binary, error long").select("row.*", "code", "error")


def decode_vector(code: bytes, codebooks: Codebooks) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return np.concatenate([entries[c] for entries, c in zip(codebooks.entries, code)])


def embeddings_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, with the error of all embeddings of its label."""
    folder = run_folder(spark, "vector-codes")
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    integer_vectors(table, "embedding").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    codebooks = fit_codebooks(vectors, "vec_id", "embedding")
    encode_vectors(vectors, "embedding", codebooks).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_small(coded, labels, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
