"""Remove passages that occur earlier in the corpus, window by window and exactly.

A first pass sketches how often the windows occur, cheaply: each window is counted by its anchor,
the smallest hash among its short runs of words, so a window never has a higher count than its
anchor. Every partition sketches its own anchors, and the merged sketch marks cells hit twice or
more. A second pass groups only windows whose cells are marked, to find the first document of each,
and a third removes all other occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.words import SPACE, Words, join_words, pieces, span_hashes, split_words, word_hashes
from chatpulse.sources.storage import shared_folder
from chatpulse.sources.tables import read_table

#: Cells of the sketch, a power of two. All executors get one bit per cell, 32 MB here. A corpus of
#: many times more words needs more cells for the same speed; results don't depend on it.
CELLS = 1 << 28

#: Parts in which the partitions' sketches are merged.
SEGMENTS = 64

ANCHOR_WORDS = 8


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values; shorter by ``size - 1``."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, the windows' anchors, and all anchors by their places."""
    n, short = len(words.starts), min(ANCHOR_WORDS, size)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    at = np.arange(n - short + 1)
    runs, reach = span_hashes(hashes, at, at + short), size - short + 1
    least = _slide(runs, reach, np.minimum)
    inside = words.text[: n - size + 1] == words.text[size - 1 :]
    edge = np.zeros(reach - 1, np.uint64)
    most = _slide(np.concatenate((edge, np.where(inside, least, 0), edge)), reach, np.maximum)
    return np.flatnonzero(inside), least[inside], runs[(most == runs) & (runs > 0)]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    return (anchors % np.uint64(cells)).astype(np.uint32), ((anchors >> np.uint64(32)) % np.uint64(cells)).astype(np.uint32)


def _sketch(size: int, cells: int):
    """Each partition's sketch: by segment, the cells hit, in order and each twice at most."""
    span = cells // SEGMENTS

    def cut(found: list[np.ndarray]) -> pa.RecordBatch:
        hit = np.sort(np.concatenate(found))
        again = np.zeros(len(hit), bool)
        again[2:] = hit[2:] == hit[:-2]
        hit = hit[~again]
        borders = np.searchsorted(hit, np.arange(SEGMENTS + 1) * span)
        parts = [(k, np.diff(hit[a:b], prepend=np.uint32(k * span)).tobytes()) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], ["segment", "steps"])

    def run(batches):
        found, held = [], 0
        for piece in pieces(batches, "text"):
            anchors = _windows(split_words(piece["text"], SPACE), size)[2]
            found += _cells(anchors, cells)
            held += 2 * len(anchors)
            if held > 1 << 24:
                yield cut(found)
                found, held = [], 0
        if held:
            yield cut(found)

    return run


def _merge(cells: int):
    """Bits of the cells hit at least twice over all partitions' sketches, for sorted segments."""
    span = cells // SEGMENTS

    def run(batches):
        segment, once, twice = None, None, None
        bits = lambda: pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["segment", "bits"])
        for batch in batches:
            for k, steps in zip(batch["segment"].to_pylist(), batch["steps"]):
                if k != segment:
                    if segment is not None:
                        yield bits()
                    segment, once, twice = k, np.zeros(span, bool), np.zeros(span, bool)
                hit = np.cumsum(np.frombuffer(steps.as_buffer(), np.uint32), dtype=np.int64)
                twice[hit[once[hit]]] = True
                twice[hit[1:][hit[1:] == hit[:-1]]] = True
                once[hit] = True
        if segment is not None:
            yield bits()

    return run


def _repeated(words: Words, size: int, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that may occur twice or more: hashes and first words."""
    at, anchors, _ = _windows(words, size)
    on = np.ones(len(at), bool)
    for cell in _cells(anchors, 8 * len(marked)):
        on &= (marked[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
    at = at[on]
    return span_hashes(word_hashes(words), at, at + size).view(np.int64), at


def _first_in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Indexes of each text's first window of each kind; windows are in order."""
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return order[new]


def _candidates(size: int, marked):
    def run(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece["text"], SPACE)
            hashes, at = _repeated(words, size, np.frombuffer(marked.value, np.uint8))
            first = _first_in_text(hashes, words.text[at])
            ids = piece["id"].take(pa.array(words.text[at[first]]))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), ids], ["window", "id"])

    return run


def _remove(size: int, marked):
    def run(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece["text"], SPACE)
            hashes, at = _repeated(words, size, np.frombuffer(marked.value, np.uint8))
            text, lists = words.text[at], piece["first_here"]
            owned = np.stack((lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()))
            first = _first_in_text(hashes, text)
            # A window stays where its text is the first to hold it, and at its first place there.
            both = np.concatenate((np.stack((hashes[first], text[first])), owned), axis=1)
            order = np.lexsort(both)
            twin = (both[:, order[1:]] == both[:, order[:-1]]).all(axis=0)
            stays = np.concatenate((order[1:][twin], order[:-1][twin]))
            gone = np.ones(len(at), bool)
            gone[first[stays[stays < len(first)]]] = False
            edge = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edge, at[gone], 1)
            np.add.at(edge, at[gone] + size, -1)
            keep = np.cumsum(edge[:-1]) == 0
            n_words, kept = np.diff(words.first), np.bincount(words.text[keep], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(n_words), pa.array(n_words - kept), join_words(words, keep)],
                ["id", "n_words", "n_removed", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, doc_id: str, text: str, size: int = 20, cells: int = CELLS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    Words lie between white space and are compared as they are. Every word goes that lies in a run
    of ``size`` words which also starts earlier: in a document of smaller id, or in the same one.
    Ids are whole numbers below 2 ** 62. Texts without an id come after all others, in an order of their
    own that is the same in every run. Rows that share an id, or equal texts without one, don't remove each
    other's words. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = rows.select("text").mapInArrow(_sketch(size, cells), "segment int, steps binary")
    merged = sketches.repartition(SEGMENTS, "segment").sortWithinPartitions("segment").mapInArrow(_merge(cells), "segment int, bits binary")
    bits = np.zeros((SEGMENTS, cells // SEGMENTS // 8), np.uint8)
    for segment, part in merged.collect():
        bits[segment] = np.frombuffer(part, np.uint8)
    marked = spark.sparkContext.broadcast(bits.tobytes())

    # Texts without an id get one each, so that none is given the windows of all the others.
    place = F.coalesce("id", F.xxhash64("text").bitwiseAND(2**62 - 1) + 2**62)
    found = rows.select(place.alias("id"), "text").mapInArrow(_candidates(size, marked), "window long, id long")
    firsts = found.groupBy("window").agg(F.min("id").alias("first"))
    firsts = firsts.groupBy("first").agg(F.collect_list("window").alias("first_here"))
    none = F.array().cast("array<long>")
    joined = rows.join(firsts, place == F.col("first"), "left").select("id", "text", F.coalesce("first_here", none).alias("first_here"))
    return joined.mapInArrow(_remove(size, marked), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", doc_id)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of twenty words seen before."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
