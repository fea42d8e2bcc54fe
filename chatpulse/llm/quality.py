"""Reject texts that a public vocabulary finds unlike the rest of their language.

Three figures of each text's tokens are measured: characters per token, the share of tokens that
spell out single bytes because the vocabulary lacks the character, and the entropy of the tokens.
Each language gets a band per figure from the quartiles of its own texts, so a language that the
vocabulary covers badly isn't judged by the figures of another.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.joins import join_small
from chatpulse.llm.vocabulary import DistinctEncoder, in_a_row
from chatpulse.llm.words import BYTE_VALUES, SPACE, join_words, pieces, span_hashes, split_words, windows
from chatpulse.sources.storage import shared_folder
from chatpulse.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIGURES = ("chars_per_token", "byte_share", "token_entropy")

#: A band reaches this many interquartile ranges beyond the quartiles, and at least the margin.
REACH, MARGINS = 2.0, {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.5}

#: Texts of fewer words say little about their tokens and aren't judged by them.
LEAST_WORDS = 50

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double"


def _repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items share their value with another, and with an earlier one, of the same group."""
    order = np.lexsort((value, group))
    g, v = group[order], value[order]
    same = np.append((g[1:] == g[:-1]) & (v[1:] == v[:-1]), False)[: len(order)]
    later, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = np.roll(same, 1)
    shared[order] = same | np.roll(same, 1)
    return shared, later


def _entropy(text: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Bits per token of each text's own token counts."""
    key, count = np.unique(text * (1 << 32) + ids, return_counts=True)
    total = np.bincount(text, minlength=n)
    spread = np.bincount(key >> 32, weights=count * np.log2(count), minlength=n)
    return np.log2(np.maximum(total, 1)) - spread / np.maximum(total, 1)


def _measure(model_file: str):
    def run(batches):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        is_byte = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.vocab_size())])
        encoder = DistinctEncoder(lambda words: in_a_row(model.encode(words.to_pylist(), num_threads=1)))
        for piece in pieces(batches, "text"):
            n, words = piece.num_rows, split_words(piece["text"], SPACE)
            n_words = np.diff(words.first)
            upto = lambda marks: np.concatenate(([0], np.cumsum(marks)))
            letters = upto((words.data & 0xC0) != 0x80)
            word_chars = np.bincount(words.text, letters[words.ends] - letters[words.starts], n).astype(np.int64)
            n_symbols = np.diff(upto(SYMBOLS[words.data])[words.offsets])

            breaks = np.flatnonzero(words.data == 10)
            starts = np.union1d(words.offsets[:-1], breaks + 1)
            ends = np.union1d(words.offsets[1:], breaks)
            line = np.searchsorted(starts, words.starts, "right") - 1
            worded = np.unique(line)
            starts, ends = starts[worded], ends[np.searchsorted(ends, starts[worded], "right")]
            text = np.searchsorted(words.offsets, starts, "right") - 1
            later = _repeated(text, span_hashes(BYTE_VALUES[words.data], starts, ends))[1]
            n_dup_lines = np.bincount(text[later], minlength=n)

            hashes, at = windows(words, 3)
            at = at[_repeated(words.text[at], hashes)[0]]
            covered = np.zeros(len(words.starts), bool)
            for k in range(3):
                covered[at + k] = True
            n_repeat_words = np.bincount(words.text[covered], minlength=n)

            # The vocabulary never joins words, so a text's tokens are those of its words.
            ids, count = encoder(pc.split_pattern(join_words(words, np.ones(len(words.starts), bool)), " ").flatten())
            text = np.repeat(np.repeat(np.arange(n), np.maximum(n_words, 1)), count)
            n_tokens = np.bincount(text, minlength=n)
            some = np.maximum(n_tokens, 1)
            figures = [word_chars / some, np.bincount(text[is_byte[ids]], minlength=n) / some, _entropy(text, ids, n)]
            counts = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_tokens]
            columns = [piece["row"], *map(pa.array, counts), *map(pa.array, figures)]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(c.split()[0] for c in MEASURES.split(", "))])

    return run


def measure_texts(docs: DataFrame, text: str, model_file: str) -> DataFrame:
    """The other columns of ``docs`` with counts of words, lines and symbols and the token figures.

    Null and empty texts have zeros throughout.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    rows = docs.select(kept, F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_measure(model_file), f"row {kind}, {MEASURES}").select("row.*", *(c.split()[0] for c in MEASURES.split(", ")))


def judge_fertility(measured: DataFrame, language: str) -> DataFrame:
    """Add ``kept``: whether all figures lie in the bands of the text's language.

    Null is a language of its own. Quartiles are taken over all texts of ``LEAST_WORDS`` words or
    more; shorter texts are kept.
    """
    quartiles = [F.percentile_approx(f, [0.25, 0.75], 1000).alias(f"_{f}") for f in FIGURES]
    bands = measured.where(F.col("n_words") >= LEAST_WORDS).groupBy(language).agg(*quartiles)
    inside = F.lit(True)
    for f in FIGURES:
        low, high = F.col(f"_{f}")[0], F.col(f"_{f}")[1]
        reach = F.greatest(REACH * (high - low), F.lit(MARGINS[f]))
        inside &= F.col(f).between(low - reach, high + reach)
    kept = (F.col("n_words") < LEAST_WORDS) | F.coalesce(inside, F.lit(True))
    return join_small(measured, bands, language).withColumn("kept", kept).drop(*(f"_{f}" for f in FIGURES))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts of every document and whether its words and tokens pass."""
    shared_folder(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = measure_texts(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judge_fertility(measured, "lang").withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("kept")).alias("kept"), *FIGURES,
    )
