"""Operators on texts against brute force, over small tables that the tests build, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatpulse.llm import near_duplicates as near_duplicates_module
from chatpulse.llm.decontaminate import contamination
from chatpulse.llm.language import fit_language_model, predict_language
from chatpulse.llm.near_duplicates import FAN, near_duplicates, prefix_length, spanning_links
from chatpulse.llm.quality import judge_fertility, measure_texts
from chatpulse.llm.substring_dedup import remove_repeats
from chatpulse.llm.tokens import TextEncoder, read_token_shards, write_token_shards
from chatpulse.llm.wavelet import WaveletMatrix

ODD = [None, "", " \n\t ", "one", "Ünï © 漢字 x", "a " * 400, "###", "same words twice same words twice"]


def _texts(seed: int) -> list[str | None]:
    """Made-up prose with exact copies, near copies and shared passages."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    passage, out = prose(30), list(ODD)
    for _ in range(25):
        text = prose(draw.randint(5, 120))
        out += [" ".join(text)] * draw.choice([1, 1, 3])
        edited = [*text]
        edited[draw.randrange(len(text))] = "changed"
        out.append(" ".join(edited))
        out.append(" ".join([*prose(10), *passage, *text[:8]]) + ".\nEnd")
    return out


@pytest.fixture(scope="module")
def texts():
    return _texts(3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "an extra column") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node string").repartition(3)


def _plain_words(text: str | None) -> list[str]:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(upper, upper.lower())))


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in map(_plain_words, texts)]
    like = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    partners = {i: [j for j in range(len(sets)) if j != i and like(sets[i], sets[j])] for i in range(len(sets))}
    found = {r["doc_id"]: r for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(p) for i, p in partners.items()}
    assert all(found[i]["class_id"] == found[j]["class_id"] for i, p in partners.items() for j in p)
    assert all(found[i]["class_id"] == i for i, p in partners.items() if not p)


def test_blocks_change_no_links(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates(docs, "doc_id", "text").collect()}
    monkeypatch.setattr(near_duplicates_module, "BLOCK_GRAMS", 100)
    assert {tuple(r) for r in near_duplicates(docs, "doc_id", "text").collect()} == whole


def test_links_of_a_large_class_meet_in_no_single_document():
    linked = np.ones((900, 900), bool)
    linked[:300, 300:] = linked[300:, :300] = False
    node = np.random.default_rng(0).permutation(900)
    to = spanning_links(linked, node)
    assert np.bincount(to).max() <= FAN + 1
    for _ in range(10):
        to = to[to]
    assert set(to[:300]) == {node[:300].argmin()} and set(to[300:]) == {300 + node[300:].argmin()}


def test_no_pair_at_the_threshold_is_missed(spark):
    # Made-up texts in pairs: 32 of a pair's 40 different five-word runs are in both.
    text = lambda i, end: " ".join([*(f"w{i}x{k}" for k in range(36)), *(f"{end}{i}x{k}" for k in range(4))])
    pairs = spark.createDataFrame([(2 * i + j, text(i, end)) for i in range(3000) for j, end in enumerate("ab")], "id long, text string")
    found = near_duplicates(pairs, "id", "text")
    assert found.where("n_links != 1 or class_id != id - id % 2").isEmpty()


def test_a_null_id_does_not_split_its_class(spark):
    rows = [(None, "one text"), (4, "one text"), (3, "one text"), (None, "another"), (None, None), (7, None)]
    found = near_duplicates(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    expected = [(None, 3, 2), (4, 3, 2), (3, 3, 2), (None, None, 0), (None, None, 0), (7, 7, 0)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_a_shorter_prefix_is_matched_for_a_higher_recall():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.99) > prefix_length(0.5, 0.99)


def test_repeats_match_a_scan_in_order(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    for cells in (1 << 28, 1 << 10):  # a sketch that is far too small costs time, not results
        found = remove_repeats(docs, "doc_id", "text", cells=cells).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_benchmark_passages_match_a_scan(spark, docs, texts):
    items = [("b", texts[-1]), ("a", texts[-1]), ("short", "One"), ("none", "!?"), ("null", None), (None, texts[-4])]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = contamination(docs, "doc_id", "text", table, "item_id", "text")
    for r in found.collect():
        words, hit, held = _plain_words(texts[r["doc_id"]]), set(), set()
        for name, text in items:
            item = _plain_words(text)
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == item[k : k + n]:
                        hit.update(range(at, at + n))
                        held.add(name)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(held - {None}))


def test_basic_counts_match_plain_python(docs, texts):
    measured = measure_texts(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in judge_fertility(measured, "lang").collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        twice = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["kept"] or len(words) >= 50


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    letters = {"x": "abcde", "y": "cdefgh"}
    say = lambda k: " ".join("".join(draw.choices(letters[k], k=5)) for _ in range(30))
    rows = [(i, k, say(k)) for i in range(60) for k in letters]
    known = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_language_model(known, "text", "lang")
    fresh = [(k, say(k)) for _ in range(20) for k in letters] + [("und", None), ("und", ""), ("und", "12 !")]
    found = predict_language(spark.createDataFrame(fresh, "truth string, text string"), "text", model).collect()
    assert all(r["truth"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    nothing = fit_language_model(known.limit(0), "text", "lang")
    assert {r["lang_pred"] for r in predict_language(known, "text", nothing).collect()} == {"und"}


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(0).integers(0, 70_000, 3000).astype(np.uint32) // 1000
    matrix = WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 5, 69, 500):
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 1234) == (ids[:1234] == token).sum()


def test_token_shards_round_trip(spark, docs, texts, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = lambda t: Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids
    spaces = ["  a  b ", "a\n\nB", "é.\nAb c", "»\nA, b", "a <|endoftext|> b", "don't  stop", "x  y", "12 !?\n z"]
    ids, length = TextEncoder(file)(pa.array([*spaces, None]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(length)[:-1])] == [encode(t) for t in [*spaces, None]]

    write_token_shards(docs, "doc_id", "text", file, f"{scratch_dir}/tokens")
    start = 0
    for r in read_token_shards(spark, f"{scratch_dir}/tokens").orderBy("id").collect():
        expected = np.array([*encode(texts[r["id"]]), 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_new_words_are_encoded_as_few_texts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = TextEncoder(file), Tokenizer.from_file(file)
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: given.append(len(texts)) or encode(texts)
    words = ["".join(random.Random(i).choices("abÉ9'-", k=7)) for i in range(500)]
    # The last texts make a special token's string if put together.
    for texts in ([" ".join(words), words[0]], ["<|endoftext", "|> a", *words[:3]]):
        ids, length = encoder(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(length)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert given[0] < 20


def test_texts_without_ids_lose_what_others_hold(spark):
    passage = " ".join(f"shared{i}" for i in range(25))
    texts = [f"own{i} " * 3 + passage for i in range(3000)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(4)
    removed = Counter(r["n_removed"] for r in remove_repeats(docs, "doc_id", "text").collect())
    assert removed == Counter({25: 2999, 0: 1})


def test_empty_tables_give_empty_results(spark, docs, scratch_dir):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(none, "doc_id", "text", file, f"{scratch_dir}/none")
    assert near_duplicates(none, "doc_id", "text").isEmpty()
    assert remove_repeats(none, "doc_id", "text").isEmpty()
    assert contamination(none, "doc_id", "text", none, "doc_id", "text").isEmpty()
    assert contamination(docs, "doc_id", "text", none, "doc_id", "text").where("n_hit > 0").isEmpty()
    assert read_token_shards(spark, f"{scratch_dir}/none").isEmpty()
