"""Tell texts' languages by sparse logistic regression on character n-grams.

The features are runs of one to three characters, hashed, weighted by how often they make up a text
and how few texts hold them. Each language's weights are learned online by the
follow-the-regularised-leader rule with L1 and L2 penalties, which leaves most of them at zero. A
temperature, fitted on labelled texts that the weights haven't seen, makes the scores probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.words import pieces, text_bytes
from chatpulse.sources.tables import read_table

UNKNOWN = "und"

#: Hashed n-grams; a power of two.
FEATURES = 1 << 16
LONGEST = 3

#: Labelled texts per language that the weights are fitted on; the counts of texts per n-gram that
#: weigh the features come from all labelled texts.
SAMPLE_PER_LANGUAGE = 1000

ALPHA, BETA, L1, L2, EPOCHS = 2.0, 1.0, 0.02, 0.001, 5

#: n-gram shares are small numbers; the penalties are set for them at this scale.
SCALE = 100.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # FEATURES x languages, with the features' own weights multiplied in
    bias: np.ndarray
    temperature: float


def n_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' hashed n-grams in a row, and their borders. Letters are lower-cased."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    borders = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    n, text = len(letters), np.repeat(np.arange(len(texts)), np.diff(borders))
    grams, hashes = np.zeros((n, LONGEST), np.uint32), np.zeros(n, np.uint32)
    for k in range(LONGEST):
        hashes[: n - k] = (hashes[: n - k] + letters[k:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashes[: n - k] ^= hashes[: n - k] >> np.uint32(15)
        # A run that would reach into the next text stands for the last shorter one once more.
        whole = np.zeros(n, bool)
        whole[: n - k] = text[k:] == text[: n - k]
        grams[:, k] = np.where(whole, hashes & np.uint32(FEATURES - 1), grams[:, k - 1])
    return grams.ravel(), borders * LONGEST


def _text_counts(batches):
    """In how many texts each n-gram occurs."""
    counts = np.zeros(FEATURES, np.int64)
    for piece in pieces(batches, "text"):
        grams, borders = n_grams(piece["text"])
        for start, end in zip(borders[:-1], borders[1:]):
            held = np.zeros(FEATURES, bool)
            held[grams[start:end]] = True
            counts += held
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["gram", "texts"])


def _shares(batches):
    """Each text's n-grams (int32) and the shares of the text that they make up (float32)."""
    for piece in pieces(batches, "text"):
        grams, borders = n_grams(piece["text"])
        rows = [np.unique(grams[a:b], return_counts=True) for a, b in zip(borders[:-1], borders[1:])]
        held = pa.array([g.astype(np.int32).tobytes() for g, _ in rows], pa.binary())
        share = pa.array([(count / max(1, count.sum())).astype(np.float32).tobytes() for _, count in rows], pa.binary())
        columns = [piece["language"], held, share]
        yield pa.RecordBatch.from_arrays(columns, ["language", "grams", "shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(texts: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from texts of (n-grams, values, language); feature 0 of the bias is one."""
    pull, squares = np.zeros((2, FEATURES + 1, n_languages))

    def weights(at):
        z = pull[at]
        step = (BETA + np.sqrt(squares[at])) / ALPHA + L2
        penalty = np.where(np.asarray(at)[:, None] == FEATURES, 0.0, L1)
        return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / step

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)):
            grams, values, language = texts[i]
            at, x = np.append(grams, FEATURES), np.append(values, 1.0)
            w = weights(at)
            miss = _softmax(x @ w)
            miss[language] -= 1
            slope = x[:, None] * miss
            grown = squares[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = grown
    w = weights(np.arange(FEATURES + 1))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are likeliest."""
    if not len(scores):
        return 1.0
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def fit_language_model(docs: DataFrame, text: str, language: str, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a language; without any, the model knows no language.

    About ``per_language`` texts of each language are drawn by a hash of their text, a fifth of
    them for the temperature.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    held = np.zeros(FEATURES)
    counts = rows.select("text").mapInArrow(_text_counts, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    for gram, texts in counts.collect():
        held[gram] = texts
    rarity = SCALE * np.log((1 + sum(sizes.values())) / (1 + held))

    share = F.element_at(F.create_map(*[F.lit(x) for k in names for x in (k, min(1.0, per_language / sizes[k]))]), F.col("language"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)
    sample = rows.where(drawn).mapInArrow(_shares, "language string, grams binary, shares binary").collect()
    sample.sort(key=lambda r: (r["language"], r["grams"], r["shares"]))
    texts = []
    for row in sample:
        grams = np.frombuffer(row["grams"], np.int32)
        texts.append((grams, (np.frombuffer(row["shares"], np.float32) * rarity[grams]).astype(np.float32), names.index(row["language"])))
    learned, left = [t for i, t in enumerate(texts) if i % 5], texts[::5]
    weights, bias = fit_weights(learned, len(names))
    scores = np.array([x @ weights[g] + bias for g, x, _ in left])
    return LanguageModel(names, weights * rarity[:, None], bias, fit_temperature(scores, np.array([k for *_, k in left])))


def _predict(model):
    def run(batches):
        m = model.value
        weights = m.weights.astype(np.float32)
        for piece in pieces(batches, "text"):
            grams, borders = n_grams(piece["text"])
            length = np.diff(borders)
            best, score = np.zeros(len(length), int), np.zeros(len(length))
            lettered = pc.fill_null(pc.match_substring_regex(piece["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if m.languages and len(grams):
                some = np.flatnonzero(length)
                sums = np.stack([np.add.reduceat(w[grams], borders[some], dtype=np.float64) for w in weights.T], axis=1)
                chance = _softmax((sums / length[some, None] + m.bias) / m.temperature)
                best[some], score[some] = chance.argmax(axis=1), chance.max(axis=1)
            known = lettered & bool(m.languages)
            names = np.array([*m.languages, UNKNOWN], object)[np.where(known, best, len(m.languages))]
            yield pa.RecordBatch.from_arrays([piece["row"], pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["row", "lang_pred", "score"])

    return run


def predict_language(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability; columns of these names are replaced.

    Null texts and texts without letters are ``und`` with a score of 0. Whole texts are read.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(sent), f"row {kind}, lang_pred string, score double").select("row.*", "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_language(rows, "text", model).drop("text")
