"""Join documents whose sets of word n-grams are similar (Jaccard), and class them.

Bands of MinHash values find candidates. Each tree gives a document one band, a prefix of fixed length
of a row of MinHash values, and documents with an equal prefix meet. The length is the longest with
which a pair right at the threshold is expected to meet in one of the trees as often as the target
recall asks. Trying longer prefixes first would find no other pairs, since all that share a longer
prefix share this one too. Documents that share a prefix are then compared exactly, every pair once, by matrix products
over blocks of documents; only counts and a spanning set of links leave a block, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.components import connected_components
from chatpulse.llm.words import PUNCTUATION, mix, pieces, split_words, windows
from chatpulse.sources.storage import shared_folder
from chatpulse.sources.tables import read_table

#: Of ten million pairs right at the threshold, one may be missed; more similar pairs are safer still.
N_GRAM, THRESHOLD, TARGET_RECALL = 5, 0.8, 1 - 1e-7
TREES, LABEL_LENGTH = 32, 16

#: Documents of a prefix that are compared in one task, and their n-grams; more are split into blocks
#: of about this size.
BLOCK, BLOCK_GRAMS = 512, 1 << 20

#: So many documents of a block, at most, are linked to one and the same for finding classes.
FAN = 32

#: Columns of the 0/1 matrix of documents and n-grams that are held at a time.
COLUMNS = 4096


def prefix_length(threshold: float, recall: float, trees: int = TREES, label_length: int = LABEL_LENGTH) -> int:
    """The longest prefix with which a pair at the threshold meets in some tree often enough."""
    length = label_length
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def tree_prefixes(hashes: np.ndarray, borders: np.ndarray, length: int) -> np.ndarray:
    """One row per document: for each tree, a hash of the first ``length`` MinHash values.

    ``hashes[borders[i]:borders[i + 1]]`` are the n-grams of document ``i``; it must have some.
    """
    draw = np.random.default_rng(11)
    flip, factor = draw.integers(0, 2**32, (2, TREES, LABEL_LENGTH), dtype=np.uint64).astype(np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(borders) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for k in range(length):
            least = np.minimum.reduceat((low ^ flip[tree, k]) * (factor[tree, k] | np.uint32(1)), borders[:-1])
            out[:, tree] = mix((out[:, tree] + least) * np.uint64(0x9E3779B97F4A7C15))
    return out


def _label(length: int, n_gram: int):
    def run(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece["text"], PUNCTUATION, lower=True)
            hashes, at = windows(words, n_gram, short=True)
            borders = np.searchsorted(at, words.first)
            some = np.flatnonzero(np.diff(borders))
            if not len(some):
                continue
            keys = tree_prefixes(hashes, np.append(borders[some], borders[-1]), length).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TREES, dtype=np.int32), keys.ravel())
            sizes = pa.array(np.diff(borders)[some])
            yield pa.RecordBatch.from_arrays([piece["node"].take(pa.array(some)), sizes, lists], ["node", "grams", "prefixes"])

    return run


def _shared(hashes: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """How many distinct hashes each pair of ``n`` documents shares; the diagonal has set sizes."""
    order = np.lexsort((document, hashes))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    hashes, document = hashes[new], document[new]
    sizes = np.bincount(document, minlength=n)
    column = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
    common = np.bincount(column)[column] > 1
    document, column = document[common], column[common]
    column = np.concatenate(([0], np.cumsum(column[1:] != column[:-1]))) if len(column) else column
    out = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, column[high - 1] - start + 1), np.float32)
        part[document[low:high], column[low:high] - start] = 1
        out += part @ part.T
    np.fill_diagonal(out, sizes)
    return out


def _n_grams(texts: pa.Table, n_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' n-grams, and the row of each; only hashes of earlier texts stay in memory."""
    hashes, document, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for piece in pieces(texts.to_batches(), "text"):
        words = split_words(piece["text"], PUNCTUATION, lower=True)
        found, at = windows(words, n_gram, short=True)
        hashes.append(found)
        document.append(words.text[at] + before)
        before += piece.num_rows
    return np.concatenate(hashes), np.concatenate(document)


def spanning_links(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row another row of its component, so that these links connect the component.

    They form a tree in which no row is named more than ``FAN`` times, so that no document of a large
    class gathers the links of all others. The first row of a component names itself.
    """
    n = len(node)
    root = np.arange(n)
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    order = np.lexsort((node, root))
    first = np.searchsorted(root[order], root[order])
    place = np.arange(n) - first
    out = np.empty(n, np.int64)
    out[order] = order[first + np.maximum(place - 1, 0) // FAN]
    return out


def _compare(threshold: float, n_gram: int):
    """Links inside one block, or between two blocks, of documents that share a prefix."""
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "links": pa.int64()})

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        n, tree = group.num_rows, group["tree"][0].as_py()
        node, block = group["node"].to_numpy(), group["block"].to_numpy()
        shared = _shared(*_n_grams(group, n_gram), n)
        sizes = np.diagonal(shared)
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if group["low"][0] != group["high"][0]:  # even if one of the two blocks is empty
            linked &= block[:, None] != block[None, :]
        prefixes = group["prefixes"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        for earlier in prefixes[:, :tree].T:  # such pairs are compared under that tree
            linked &= earlier[:, None] != earlier[None, :]
        links = linked @ group["copies"].to_numpy()
        some = links > 0
        return pa.table([node[some], node[spanning_links(linked, node)[some]], links[some]], schema=schema)

    return run


def near_duplicates(
    docs: DataFrame,
    doc_id: str,
    text: str,
    threshold: float = THRESHOLD,
    n_gram: int = N_GRAM,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents that share at least ``threshold`` of their word n-grams
    (A-Z count as a-z); classes are what these links connect, named after their smallest id. Equal
    texts are compared once and counted as often as they occur. A text of fewer words than
    ``n_gram`` is one n-gram. Null texts and texts without words link to nothing.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("node"), F.col(text).alias("text"))
    # The keeper may have a null id; a class is named after an id that isn't null.
    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id")).alias("keeper"), F.min("id").alias("least")
    )

    length = prefix_length(threshold, recall)
    labels = rows.select("node", "text").mapInArrow(_label(length, n_gram), "node long, grams long, prefixes array<long>")
    labels = labels.groupBy("node").agg(F.first("prefixes").alias("prefixes"), F.first("grams").alias("grams")).checkpoint()

    placed = labels.select("node", "grams", F.posexplode("prefixes").alias("tree", "prefix"))
    crowd = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node")), F.sum(F.shiftright(F.xxhash64("node", F.lit(1)), 24))]
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int")
    met = placed.groupBy("tree", "prefix").agg(blocks.alias("blocks"), *(c.alias(f"c{i}") for i, c in enumerate(crowd))).where("c0 > 1")
    # The same documents often meet in many trees. They are compared under the first.
    met = met.groupBy("c0", "c1", "c2", "blocks").agg(F.min(F.struct("tree", "prefix")).alias("at")).select("at.*", "blocks")
    members = placed.drop("grams").join(met, ["tree", "prefix"]).withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")

    needed = members.select("node").distinct()
    single = rows.withColumn("keeper", F.struct("id")).join(nodes.drop("least").join(needed, "node", "left_semi"), ["node", "keeper"])
    known = labels.drop("grams").join(single.drop("keeper", "id").dropDuplicates(["node"]), "node")
    found = (
        members.join(known, "node")
        .groupBy("tree", "prefix", "low", "high")
        .applyInArrow(_compare(threshold, n_gram), "a long, b long, links long")
        .checkpoint()
    )
    roots = connected_components(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    worded = labels.select("node").join(nodes, "node").join(roots, "node", "left").join(links, "node", "left")
    worded = worded.withColumn("root", F.coalesce("root", "node"))
    classes = worded.groupBy("root").agg(F.min("least").alias("class_id"))
    worded = worded.join(classes, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "node").join(worded, "node", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class all documents by near copies: four fifths or more of their five-word runs in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
