"""Vector codes, text scores and ranked search against brute force on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import backoff
from chatpulse.llm.backoff import discounts, fit_backoff, score_texts
from chatpulse.llm.joins import join_small
from chatpulse.llm.ranked_search import search_index, write_index
from chatpulse.llm.vector_codes import EntrySearch, decode_vector, encode_vectors, fit_codebooks, integer_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts of few words, with odd ones and one very long one."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abÉé9", k=draw.randint(1, 4))) for _ in range(60)]
    prose = lambda k: " ".join(draw.choices(words, [1 / (i + 1) for i in range(60)], k=k))
    return [None, "", " \n\t ", "...", "One one ONE", "unique-words only_here", prose(30_000), *(prose(draw.randint(1, 60)) for _ in range(n))]


# --- Vector codes -----------------------------------------------------------------------------


@pytest.mark.parametrize("scale", [3, 500, 1 << 25])
def test_entry_search_finds_the_nearest_and_breaks_ties(scale):
    draw = np.random.default_rng(1)
    entries = draw.integers(-scale, scale + 1, (40, 3))
    points = draw.integers(-scale, scale + 1, (500, 3))
    squares = ((points[:, None] - entries) ** 2).sum(axis=2)
    best, distance = EntrySearch(entries)(points)
    assert (best == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


VECTORS = "vec_id long, embedding array<float>, code string"


def test_codes_match_plain_clustering(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(scale=0.1, size=8)).astype(np.float32).tolist() for i in range(120)]
    odd = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7, [0.5] * 7]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], *odd])]
    table = integer_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), "embedding").cache()
    books = fit_codebooks(table, "vec_id", "embedding", parts=4, entries=16, rounds=3)
    found = {r["vec_id"]: r for r in encode_vectors(table, "embedding", books).collect()}
    assert sorted(found) == list(range(121))

    whole = np.array([[math.floor(1024 * x) for x in v] for v in [*vectors, vectors[0]]])
    parts = [whole[:, k : k + 2] for k in range(0, 8, 2)]
    entries = [p[:16].copy() for p in parts]
    nearest = lambda p, e: ((p[:, None] - e) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(3):
        for p, e in zip(parts, entries):
            best = nearest(p, e)
            for j in set(best.tolist()):
                e[j] = p[best == j].sum(axis=0) // (best == j).sum()
    codes = np.stack([nearest(p, e) for p, e in zip(parts, entries)], axis=1)
    assert [list(found[i]["code"]) for i in range(121)] == codes.tolist()
    assert all(((decode_vector(found[i]["code"], books) - whole[i]) ** 2).sum() == found[i]["error"] for i in range(121))


def test_codes_of_no_vectors(spark):
    table = integer_vectors(spark.createDataFrame([(1, None, "x")], VECTORS), "embedding")
    books = fit_codebooks(table, "vec_id", "embedding")
    assert encode_vectors(table, "embedding", books).collect() == []
    assert len(books.digest()) == 64


@pytest.mark.parametrize("small", [100, 1])
def test_join_small_keeps_nulls_and_missing_keys(spark, monkeypatch, small):
    monkeypatch.setattr("chatpulse.llm.joins.SMALL_ROWS", small)
    rows = spark.createDataFrame([(k,) for k in [1, 1, 2, None, 3]], "key int")
    summary = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "key int, total int")
    found = Counter(tuple(r) for r in join_small(rows, summary, "key").collect())
    assert found == Counter([(1, 10), (1, 10), (2, 20), (None, 30), (3, None)])


# --- Text scores ------------------------------------------------------------------------------


def _tokens(text: str | None) -> list[str]:
    return [*(w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")), "</end>"]


def _plain_model(texts: list[str | None]):
    """The probability of a token after another, worked out from its definition."""
    count = Counter(w for t in texts for w in _tokens(t))
    total = sum(count.values()) + len(count) + 1
    weight = Counter({w: n + 1 for w, n in count.items()}) + Counter({"never seen": 1})
    pairs = Counter((a, b) for t in texts for a, b in zip([None, *_tokens(t)], _tokens(t)))
    keep = discounts([sum(n == r for n in pairs.values()) for r in range(1, 7)])

    def probability(word, after):
        seen = {b: n for (a, b), n in pairs.items() if a == after}
        word = word if word in count else "never seen"
        if not seen:
            return weight[word] / total
        kept = {b: n * keep[min(n, 6)] for b, n in seen.items()}
        size = sum(seen.values()) + (sum(kept.values()) == sum(seen.values()))
        if word in seen:
            return kept[word] / size
        return (1 - sum(kept.values()) / size) * weight[word] / sum(w for b, w in weight.items() if b not in seen)

    return probability, count, total


@pytest.mark.parametrize("common", [1 << 21, 500, 1])
def test_scores_match_the_definition(spark, scratch_dir, monkeypatch, common):
    monkeypatch.setattr(backoff, "COMMON", common)
    monkeypatch.setattr(backoff, "BUCKET_TOKENS", 4000)
    texts = _texts(4, 80)
    training, others = texts[::2], [*texts, "words never seen", "a" * 100_000]
    schema = "doc_id long, text string, score string"
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(training)], schema).repartition(3).write.parquet(f"{scratch_dir}/train")
    # Ids repeat and can be null.
    rows = [(None if i == 5 else i // 2, t, "x") for i, t in enumerate(others)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/docs")
    model = fit_backoff(spark, spark.read.parquet(f"{scratch_dir}/train"), "text", f"{scratch_dir}/model")
    found = score_texts(spark, spark.read.parquet(f"{scratch_dir}/docs"), "doc_id", "text", model).collect()

    probability, count, total = _plain_model(training)
    for after in [None, "</end>", *list(count)[:20]]:
        if after != "</end>":
            assert sum(probability(w, after) for w in [*count, "never seen"]) == pytest.approx(1)
    expected = []
    for (doc_id, text, _) in rows:
        tokens = _tokens(text)
        base = sum(math.log10((count[w] + 1) / total) for w in tokens)
        score = sum(math.log10(probability(b, a)) for a, b in zip([None, *tokens], tokens))
        expected.append((-1 if doc_id is None else doc_id, len(tokens), sum(count[w] > 0 for w in tokens), base, score))
    got = [(-1 if r["doc_id"] is None else r["doc_id"], *r[1:]) for r in found]
    flat = lambda rows: [x for r in sorted(rows) for x in r]
    assert flat(got) == pytest.approx(flat(expected))


def test_scores_without_training_texts_or_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_backoff(spark, empty, "text", f"{scratch_dir}/none")
    assert score_texts(spark, empty, "doc_id", "text", model).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in score_texts(spark, one, "doc_id", "text", model).collect()] == [(1, 3, 0, 0.0, 0.0)]


# --- Ranked search ----------------------------------------------------------------------------


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_search_matches_scoring_every_document(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr("chatpulse.llm.ranked_search.BLOCK_POSTINGS", block)
    texts = _texts(5, 150)
    texts += texts[-40:]
    docs = spark.createDataFrame([(None if i == 9 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    size = write_index(docs.repartition(3), "doc_id", "text", f"{scratch_dir}/index")
    items = [("a", texts[20]), ("b", None), ("c", "9 one a É"), ("c", "9 one a É"), ("d", "nowhere"), (None, texts[30])]
    found = search_index(spark, f"{scratch_dir}/index", size, spark.createDataFrame(items, "item string, text string"), "item", "text", k=15)
    got = sorted((r["item"] or "", r["rank"], r["doc"], r["score"]) for r in found.collect())

    terms = lambda t: [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counted = [(i, Counter(terms(t))) for i, t in enumerate(texts) if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    expected = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if w in c)
            scores.append((-score, i == 9, i))
        best = sorted(s for s in scores if s[0] < 0)[:15]
        expected += [(item or "", k + 1, None if last else i, -s) for k, (s, last, i) in enumerate(best)]
    assert got == sorted(expected)


def test_search_of_nothing(spark, scratch_dir):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    size = write_index(docs, "doc_id", "text", f"{scratch_dir}/empty")
    items = docs.select(F.lit("a").alias("item"), F.lit("a").alias("text"))
    assert search_index(spark, f"{scratch_dir}/empty", size, items, "item", "text").collect() == []
    assert search_index(spark, f"{scratch_dir}/empty", size, items.limit(0), "item", "text").collect() == []
