"""Rank all documents for search texts, by an index that groups documents of like length.

A document's length enters its scores only through a whole number, the normaliser. Documents of equal
normaliser form a stratum, and a term's postings lie by stratum and, within it, by falling term
frequency. So postings of one stratum and frequency share their impact, which is computed once, and the
first posting of each term bounds what any document of the stratum can score. A search visits strata by
falling bound and stops when none can still reach the best documents found.

The index is a table of blocks of documents, each with all its terms. Tasks search their blocks on their
own and pass on their best documents only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.words import PUNCTUATION, mix, pieces, split_words, word_hashes
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import read_table

#: Terms are runs of letters, digits and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: A block of the index is closed when it has this many postings.
BLOCK_POSTINGS = 1 << 20

#: Search texts are sent to the tasks in groups of about this many characters.
QUERY_CHARS = 1 << 23

#: Stands for a null id, which comes after all others.
NO_ID = 2**63 - 1

_BLOCK = "docs binary, normalisers binary, terms binary, firsts binary, places binary, counts binary"


@dataclass(frozen=True)
class CorpusSize:
    """How many documents have terms, and how many terms they have together."""

    documents: int
    terms: int

    def normaliser(self, length: np.ndarray) -> np.ndarray:
        return 50 + 50 * length * self.documents // max(self.terms, 1)

    def weight(self, holders: np.ndarray) -> np.ndarray:
        """The weight of terms that so many documents hold."""
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holders + 1))).astype(np.int64)


def impact(count: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
    """What a term adds to a score, per unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 20 * normaliser)


def corpus_size(docs: DataFrame, text: str) -> CorpusSize:
    length = F.coalesce(F.regexp_count(F.col(text), F.lit(TERM)), F.lit(0)).cast("long")
    size = docs.select(length.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    return CorpusSize(*size)


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: the text, the term's hash and its count; and all texts' lengths."""
    words = split_words(texts, PUNCTUATION, lower=True)
    terms = word_hashes(words)
    both = mix(terms + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, count = np.unique(both, return_index=True, return_counts=True)
    return words.text[first], terms[first], count, np.diff(words.first)


def _block(held: list[tuple], size: CorpusSize) -> pa.RecordBatch:
    docs, lengths = (np.concatenate([h[k] for h in held]) for k in (0, 1))
    before = np.cumsum([0, *(len(h[0]) for h in held)])
    place = np.concatenate([h[2] + b for h, b in zip(held, before)])
    terms, count = (np.concatenate([h[k] for h in held]) for k in (3, 4))
    normaliser = size.normaliser(lengths)
    order = np.lexsort((-count, normaliser[place], terms))
    terms, firsts = np.unique(terms[order], return_index=True)
    arrays = (docs, normaliser, terms, firsts, place[order].astype(np.int32), count[order].astype(np.int32))
    columns = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCK.split(", ")])


def _build(size: CorpusSize):
    def run(batches):
        held, postings = [], 0
        for piece in pieces(batches, "text"):
            place, terms, count, lengths = _postings(piece["text"])
            held.append((pc.fill_null(piece["id"], NO_ID).to_numpy(), lengths, place, terms, count))
            postings += len(terms)
            if postings >= BLOCK_POSTINGS:
                yield _block(held, size)
                held, postings = [], 0
        if postings:
            yield _block(held, size)

    return run


def write_index(docs: DataFrame, doc_id: str, text: str, folder: str) -> CorpusSize:
    """Index the whole texts under ``folder``, which must be new; ids are whole numbers or null.

    A-Z count as a-z. Null texts and texts without terms are found by no search.
    """
    size = corpus_size(docs, text)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_build(size), _BLOCK).write.parquet(folder)
    return size


def _holders(wanted: np.ndarray):
    """How many documents of each block hold each wanted term."""

    def run(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, firsts, places in zip(batch["terms"], batch["firsts"], batch["n_places"].to_pylist()):
                terms = np.frombuffer(terms.as_buffer(), np.uint64)
                held = np.diff(np.append(np.frombuffer(firsts.as_buffer(), np.int64), places))
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                total += np.where(terms[at] == wanted, held[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "holders"])

    return run


class _Block:
    """One block of the index, opened for searching."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
        self.docs, self.terms = read("docs", np.int64), read("terms", np.uint64)
        self._places, self._counts = read("places", np.int32), read("counts", np.int32)
        self._borders = np.append(read("firsts", np.int64), len(self._places))
        normalisers = read("normalisers", np.int64)
        self._strata, self._stratum = np.unique(normalisers, return_inverse=True)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """The ``k`` best of ``best`` and this block's documents, as scores and ids."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        starts, ends = self._borders[at[held]], self._borders[at[held] + 1]
        size = ends - starts
        if not len(size):
            return best
        term = np.repeat(np.arange(len(size)), size)
        posting = np.arange(len(term)) + np.repeat(starts - np.cumsum(size) + size, size)
        place, count = self._places[posting], self._counts[posting].astype(np.int64)
        stratum = self._stratum[place]
        # Postings of one term, stratum and count lie together and share their impact.
        new_stratum = np.append(True, (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1]))
        run = np.flatnonzero(new_stratum | np.append(True, count[1:] != count[:-1]))
        adds = weights[held][term[run]] * impact(count[run], self._strata[stratum[run]])
        bound = np.zeros(len(self._strata), np.int64)
        np.add.at(bound, stratum[run][new_stratum[run]], adds[new_stratum[run]])
        adds = np.repeat(adds, np.diff(np.append(run, len(term))))
        visits, done, step = np.argsort(-bound, kind="stable"), 0, 8
        while done < len(visits):
            least = best[0][k - 1] if len(best[0]) >= k else 1
            ahead = visits[done : done + step]
            ahead = ahead[bound[ahead] >= least]
            if not len(ahead):
                break
            chosen = np.zeros(len(bound), bool)
            chosen[ahead] = True
            on = chosen[stratum]
            score = np.zeros(len(self.docs), np.int64)
            np.add.at(score, place[on], adds[on])
            best = _best(best, score, self.docs, max(least, 1), k)
            done, step = done + step, 4 * step
        return best


def _best(best: tuple[np.ndarray, np.ndarray], score: np.ndarray, docs: np.ndarray, least: int, k: int):
    able = np.flatnonzero(score >= least)
    score, docs = np.append(best[0], score[able]), np.append(best[1], docs[able])
    order = np.lexsort((docs, -score))[:k]
    return score[order], docs[order]


def _search(queries: list[tuple], k: int):
    def run(batches):
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                block = _Block({name: batch[name][i] for name in batch.schema.names})
                best = [block.search(terms, weights, b, k) for (_, terms, weights), b in zip(queries, best)]
        for (item, _, _), (score, docs) in zip(queries, best):
            columns = [pa.array([item] * len(score), pa.string()), pa.array(docs, mask=docs == NO_ID), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc", "score"])

    return run


def search_index(spark: SparkSession, folder: str, size: CorpusSize, items: DataFrame, item_id: str, text: str, k: int = 50) -> DataFrame:
    """The ``k`` best documents of the index for each item's text: ``item``, ``rank``, ``doc`` and ``score``.

    A term counts once however often the text holds it. Equal scores are ranked by id, null last; documents
    that share no term with an item are not among its best. ``item`` is the item's id as text.
    Equal items count once. Items go to the tasks in groups of bounded size.
    """
    index = spark.read.parquet(folder)
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(text, F.lit("")).alias("text")).distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + chars // QUERY_CHARS
    found = []
    for group in range(groups):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        place, terms, _, _ = _postings(pa.array([r["text"] for r in rows], pa.string()))
        wanted, number = np.unique(terms, return_inverse=True)
        sizes = index.select("terms", "firsts", (F.length("places") / 4).cast("long").alias("n_places"))
        counted = sizes.mapInArrow(_holders(wanted), "term long, holders long").groupBy("term").agg(F.sum("holders"))
        holders = np.zeros(len(wanted), np.int64)
        # A row per distinct term of the group's texts.
        for term, n in counted.collect():
            holders[term] = n
        weights = size.weight(holders)
        queries = [(r["item"], terms[place == i], weights[number[place == i]]) for i, r in enumerate(rows)]
        found.append(index.mapInArrow(_search(queries, k), "item string, doc long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last()))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", rank)
    return best.where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    folder = f"{run_folder(spark, 'search')}/index"
    size = write_index(read_table(spark, data_dir, "documents"), "doc_id", "text", folder)
    items = read_table(spark, data_dir, "benchmark")
    best = search_index(spark, folder, size, items, "item_id", "text")
    return best.select(F.col("item").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
