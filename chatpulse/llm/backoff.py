"""Score texts by a word-pair model that backs off to single words (Katz).

A word's probability after another is its share of what followed there in the training texts. Pairs seen
five times or less are discounted by Good and Turing's estimate, and what that frees goes to the words
never seen there, in proportion to their own frequency. The weight of each context is computed from exact
sums, so that all probabilities after it add up to one.

Counts lie in tables of many buckets, dealt so that a context with many pairs fills several buckets and a
rare one shares its bucket. Documents ask a bucket for all their pairs in it at once. Words and pairs that
make up more than one in ``COMMON`` of the training tokens are few by that very rule; every task has
them at hand. The others are looked up in their buckets. Scores don't depend on which words are common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm.packed import PACKED, by_bucket, count_keys, pack_keys, squeeze, unpack_keys, unsqueeze
from chatpulse.llm.words import SPACE, mix, pieces, split_words, word_hashes
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import read_table

#: No more words, and no more pairs, than this can each be more than one in so many tokens.
COMMON = 1 << 22

#: A pair of common words is one number, the context's above the word's.
WORD_BITS = np.uint64(23)

#: Marks the numbers of words that aren't common, which are their hashes.
RARE = np.uint64(1 << 63)

#: In place of a word, asks for the context alone.
ANY = np.int64(-1)

#: About this many tokens' pairs, or characters' words, go to one bucket.
BUCKET_TOKENS, BUCKET_CHARS = 1 << 22, 1 << 26

#: Pairs seen more often than this keep their whole count.
DISCOUNTED = 5

#: Documents ask together when they have this many tokens.
BLOCK_TOKENS = 1 << 21

#: Stands for a null id.
NO_ID = 2**63 - 1

END = np.uint64(0x5BD1E9955BD1E995)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, the text of each, and where each text starts. An end follows each text's words."""
    words = split_words(texts, SPACE, lower=True)
    count = np.arange(len(texts))
    tokens, text = np.insert(word_hashes(words), words.first[1:], END), np.insert(words.text, words.first[1:], count)
    return tokens, text, words.first[:-1] + count


def _word_bucket(buckets: int):
    return lambda words: (words % np.uint64(buckets)).astype(np.int64)


def _words(batches):
    for piece in pieces(batches, "text"):
        yield text_tokens(piece["text"])[0]


@dataclass(frozen=True)
class Vocabulary:
    """The common words in order of their hashes, their counts, and totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    texts: int
    word_buckets: int

    @property
    def start(self) -> int:
        """The number of a text's start as a context; common words have the numbers below."""
        return len(self.words)

    @property
    def total(self) -> int:
        """The weights of all words and one unknown word together; a word weighs one more than its count."""
        return self.tokens + self.types + 1

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Common words' places in ``words``, and negative numbers for all others."""
        rare = (words | RARE).view(np.int64)
        if not self.start:
            return rare
        at = np.minimum(np.searchsorted(self.words, words), self.start - 1)
        return np.where(self.words[at] == words, at, rare)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """The tokens' contexts and words as numbers, the words' hashes, and the tokens' texts."""
        words, text, starts = text_tokens(texts)
        word = self.numbers(words)
        context = np.roll(word, 1)
        context[starts] = self.start
        return context, word, words, text

    def pair_bucket(self, pairs: np.ndarray) -> np.ndarray:
        """Common contexts lie in a row, each as long as its count; a pair has a fixed place within its context."""
        length = np.append(self.counts, self.texts)
        context = (pairs >> WORD_BITS).astype(np.int64)
        within = (mix(pairs) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        place = (np.cumsum(length) - length)[context] + (within * length[context]).astype(np.int64)
        return self.word_buckets + place // BUCKET_TOKENS

    def rare_bucket(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """All pairs of a rare context lie in one bucket, those of common ones are dealt by their rare word."""
        buckets = 1 + self.tokens // BUCKET_TOKENS
        first = self.word_buckets + 1 + (self.tokens + self.texts) // BUCKET_TOKENS
        place = mix(np.where(context < 0, context, word).view(np.uint64)) % np.uint64(buckets)
        return first + place.astype(np.int64) + np.where(context < 0, 0, buckets)


def _common_pairs(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.astype(np.uint64) << WORD_BITS | word.astype(np.uint64)


def _rare_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64) + END) ^ word.view(np.uint64))


@dataclass(frozen=True)
class BackoffModel:
    """``folder`` holds the tables of counts; the arrays of logarithms have a number per common context."""

    folder: str
    vocabulary: Vocabulary
    discounts: np.ndarray
    log_total: np.ndarray
    log_backoff: np.ndarray
    common_pairs: np.ndarray
    common_gains: np.ndarray

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """How much of their counts pairs leave to words unseen after their context."""
        return counts * (1 - self.discounts[np.minimum(counts, DISCOUNTED + 1)])

    def context_logs(self, tokens: np.ndarray, freed: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's total, and its factor for words unseen after it; ``seen`` is the weight of the others."""
        # Where no pair is discounted, one more token leaves something for unseen words.
        spare = np.where(freed > 0, 0.0, 1.0)
        left = np.log10(freed + spare) - np.log10(tokens + spare)
        return np.log10(tokens + spare), left - np.log10(self.vocabulary.total - seen) + np.log10(self.vocabulary.total)

    def gains(self, counts: np.ndarray, weights: np.ndarray, log_total: np.ndarray, log_backoff: np.ndarray) -> np.ndarray:
        """How much more likely, in powers of ten, pairs are than by backing off."""
        kept = np.log10(counts - self.freed(counts))
        return kept - log_total - log_backoff - np.log10(weights) + np.log10(self.vocabulary.total)

    def common_pair_gains(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        context, word = (pairs >> WORD_BITS).astype(np.int64), (pairs & (np.uint64(1) << WORD_BITS) - np.uint64(1)).astype(np.int64)
        return self.gains(counts, self.vocabulary.counts[word] + 1, self.log_total[context], self.log_backoff[context])


def discounts(seen: list[int]) -> np.ndarray:
    """What each count keeps, from how many pairs were ``seen`` once, twice and so on up to six times.

    Where the estimate isn't between 0 and 1, as in small corpora, a count loses one half.
    """
    n = [0, *seen]
    keep = np.ones(DISCOUNTED + 2)
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        estimate = (ratio - beyond) / (1 - beyond) if beyond < 1 else 0.0
        keep[r] = estimate if 0 < estimate < 1 else (r - 0.5) / r
    return keep


_SUMS = ["tokens", "seen", *(f"seen_{r}" for r in range(1, DISCOUNTED + 2))]


def _contexts(weights: np.ndarray):
    """Sums over each common context's pairs with common words; a context lies in few buckets."""

    def run(batches):
        for batch in batches:
            for n, keys, numbers in zip(batch["n"].to_pylist(), batch["keys"].to_pylist(), batch["numbers"].to_pylist()):
                pairs, counts = unpack_keys(keys, n), unsqueeze(numbers, n, np.int64)
                context, word = pairs >> WORD_BITS, pairs & (np.uint64(1) << WORD_BITS) - np.uint64(1)
                first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
                values = [counts, weights[word.astype(np.int64)]]
                values += [(counts == r).astype(np.int64) for r in range(1, DISCOUNTED + 2)]
                columns = [context[first].astype(np.int64), *(np.add.reduceat(v, first) for v in values)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", *_SUMS])

    return run


def _frequent(least: int):
    """Keys that occur ``least`` times or more."""

    def run(batches):
        for batch in batches:
            for n, keys, numbers in zip(batch["n"].to_pylist(), batch["keys"].to_pylist(), batch["numbers"].to_pylist()):
                counts = unsqueeze(numbers, n, np.int64)
                on = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(unpack_keys(keys, n)[on].view(np.int64)), pa.array(counts[on])], ["key", "count"])

    return run


def _common(counts: DataFrame, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that make up one in ``COMMON`` tokens or more, in order, and their counts."""
    least = max(1, -(-tokens // COMMON))
    found = counts.mapInArrow(_frequent(least), "key long, count long").toArrow()
    keys, counts = found["key"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def _totals(batches):
    for batch in batches:
        n, numbers = batch["n"].to_pylist(), batch["numbers"].to_pylist()
        tokens = [int(unsqueeze(x, k, np.int64).sum()) for k, x in zip(n, numbers)]
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), batch["n"]], ["tokens", "types"])


def _count_rare_pairs(texts: DataFrame, shared) -> DataFrame:
    """``context``, ``word``, ``n`` and the word's ``weight`` for each pair with a word that isn't common.

    All tokens of a rare word meet in one task, which so knows the word's count, and those of a rare
    context and a common word meet by their context. Neither can be many.
    """

    def run(batches):
        vocabulary = shared.value
        for piece in pieces(batches, "text"):
            context, word, _, _ = vocabulary.pairs(piece["text"])
            rare = (context < 0) | (word < 0)
            context, word = context[rare], word[rare]
            weight = np.append(vocabulary.counts + 1, 0)[np.where(word < 0, -1, word)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (context, word, weight)], ["context", "word", "weight"])

    met = F.when(F.col("word") < 0, F.col("word")).otherwise(F.col("context"))
    rows = texts.mapInArrow(run, "context long, word long, weight long").withColumn("met", met).repartition("met")
    pairs = rows.groupBy("met", "word", "context", "weight").agg(F.count(F.lit(1)).alias("n"))
    of_word = F.sum("n").over(Window.partitionBy("met", "word")) + 1
    return pairs.select("context", "word", "n", F.when(F.col("word") < 0, of_word).otherwise(F.col("weight")).alias("weight"))


def fit_backoff(spark: SparkSession, docs: DataFrame, text: str, folder: str) -> BackoffModel:
    """Learn from whole texts; ``folder`` must be new and shared. Null is an empty text: an end only."""
    texts = docs.select(F.col(text).alias("text"))
    n_texts, chars = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = 1 + chars // BUCKET_CHARS
    count_keys(texts, _words, _word_bucket(buckets)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tokens, types = words.mapInArrow(_totals, "tokens long, types long").agg(F.sum("tokens"), F.sum("types")).first()
    vocabulary = Vocabulary(*_common(words, tokens or 0), tokens or 0, types or 0, n_texts, buckets)

    shared = spark.sparkContext.broadcast(vocabulary)

    def pairs(batches):
        for piece in pieces(batches, "text"):
            context, word, _, _ = shared.value.pairs(piece["text"])
            common = (context >= 0) & (word >= 0)
            yield _common_pairs(context[common], word[common])

    count_keys(texts, pairs, lambda keys: shared.value.pair_bucket(keys)).write.parquet(f"{folder}/pairs")
    _count_rare_pairs(texts, shared).write.parquet(f"{folder}/rare_pairs")
    counted, rare = spark.read.parquet(f"{folder}/pairs"), spark.read.parquet(f"{folder}/rare_pairs")
    seen = [F.count_if(F.col("n") == r).alias(f"seen_{r}") for r in range(1, DISCOUNTED + 2)]
    of_common = counted.mapInArrow(_contexts(vocabulary.counts + 1), ", ".join(f"{c} long" for c in ["context", *_SUMS]))
    of_rare = rare.where("context >= 0").groupBy("context").agg(F.sum("n").alias("tokens"), F.sum("weight").alias("seen"), *seen)
    # A row per common word.
    table = of_common.union(of_rare).groupBy("context").agg(*[F.sum(c).alias(c) for c in _SUMS]).toArrow()
    sums = {c: table[c].to_numpy() for c in table.column_names}
    others = rare.where("context < 0").agg(*seen).first()
    keep = discounts([int(sums[f"seen_{r}"].sum()) + others[f"seen_{r}"] for r in range(1, DISCOUNTED + 2)])
    return _with_contexts(counted, folder, vocabulary, keep, sums)


def _with_contexts(counted: DataFrame, folder: str, vocabulary: Vocabulary, keep: np.ndarray, sums: dict[str, np.ndarray]) -> BackoffModel:
    log_total, log_backoff = np.zeros((2, vocabulary.start + 1))
    pairs, counts = _common(counted, vocabulary.tokens)
    model = BackoffModel(folder, vocabulary, keep, log_total, log_backoff, pairs, np.zeros(len(pairs)))
    freed = sum(sums[f"seen_{r}"] * r * (1 - keep[r]) for r in range(1, DISCOUNTED + 1))
    log_total[sums["context"]], log_backoff[sums["context"]] = model.context_logs(sums["tokens"], freed, sums["seen"])
    model.common_gains[:] = model.common_pair_gains(pairs, counts)
    return model


# --- Scoring ----------------------------------------------------------------------------------

#: ``kind`` tells a bucket of the tables from what a block of documents asks of it and knows by itself.
#: Pairs with a rare word are in one table if their context is common, and in another if it is rare.
#: Answers are of the kind of their bucket. ``block`` numbers the blocks of documents.
WORD_TABLE, PAIR_TABLE, RARE_WORDS, RARE_CONTEXTS, ASKED, KNOWN = range(6)
_MESSAGE = f"kind int, block long, {PACKED}"
_SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _MESSAGE.split(", ")])


def _ask(shared):
    def run(batches):
        model: BackoffModel = shared.value
        vocabulary = model.vocabulary
        # The last numbers stand for rare words.
        gain_of_one, log_backoff = np.append(np.log10(vocabulary.counts + 1), 0.0), np.append(model.log_backoff, 0.0)
        block = TaskContext.get().partitionId() << 32
        facts, asked, docs, tokens = [], [], 0, 0

        def close():
            rows = [(KNOWN, block, block, docs, b"", squeeze(np.concatenate(facts, axis=1).ravel()))]
            buckets, keys, doc = (np.concatenate(x) for x in zip(*asked))
            order = np.argsort(keys, kind="stable")
            rows += [(ASKED, block, *row) for row in by_bucket(buckets[order], keys[order], doc[order])]
            return _messages(rows)

        for piece in pieces(batches, "text"):
            n = piece.num_rows
            context, word, hashes, text = vocabulary.pairs(piece["text"])
            rare, rare_context, doc = word < 0, context < 0, text + docs
            base = gain_of_one[np.where(rare, -1, word)] - np.log10(vocabulary.total)
            score = base + log_backoff[np.where(rare_context, -1, context)]
            common = np.flatnonzero(~rare & ~rare_context)
            pair = _common_pairs(context[common], word[common])
            if len(model.common_pairs):
                at = np.minimum(np.searchsorted(model.common_pairs, pair), len(model.common_pairs) - 1)
                known = model.common_pairs[at] == pair
                score[common[known]] += model.common_gains[at[known]]
                common, pair = common[~known], pair[~known]
            ids = pc.fill_null(piece["id"], NO_ID).to_numpy()
            counts = [ids, np.bincount(text, minlength=n), np.bincount(text[~rare], minlength=n)]
            sums = [np.bincount(text, weights=x, minlength=n).view(np.int64) for x in (base, score)]
            facts.append(np.stack([*counts, *sums]))
            asked.append((_word_bucket(vocabulary.word_buckets)(hashes[rare]), hashes[rare], doc[rare]))
            asked.append((vocabulary.pair_bucket(pair), pair, doc[common]))
            for on, after in ((rare | rare_context, word), (rare_context, np.full(len(word), ANY))):
                asked.append((vocabulary.rare_bucket(context[on], after[on]), _rare_keys(context[on], after[on]), doc[on]))
            docs, tokens = docs + n, tokens + len(word)
            if tokens >= BLOCK_TOKENS:
                yield close()
                block += 1
                facts, asked, docs, tokens = [], [], 0, 0
        if docs:
            yield close()

    return run


def _deal_rare_pairs(shared):
    """Packed rows of rare contexts' pairs, and of what common contexts' pairs with rare words gain."""

    def run(batches):
        model: BackoffModel = shared.value
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            context, word, n, weight = (np.concatenate(x) for x in zip(*held))
            on, out = context < 0, []
            gains = model.gains(n[~on], weight[~on], model.log_total[context[~on]], model.log_backoff[context[~on]])
            tables = [(RARE_WORDS, ~on, _rare_keys(context[~on], word[~on]), [gains.view(np.int64)])]
            tables.append((RARE_CONTEXTS, on, context[on].view(np.uint64), [word[on], n[on], weight[on]]))
            for kind, part, keys, numbers in tables:
                bucket = model.vocabulary.rare_bucket(context[part], word[part])
                order = np.lexsort((keys, bucket))
                bucket, keys, numbers = bucket[order], keys[order], np.stack(numbers)[:, order]
                borders = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
                for a, b in zip(borders[:-1], borders[1:]):
                    if b > a:
                        out.append((kind, 0, int(bucket[a]), int(b - a), pack_keys(keys[a:b]), squeeze(numbers[:, a:b].ravel())))
            return _messages(out)

        for batch in batches:
            if batch.num_rows:
                held.append([batch[c].to_numpy() for c in ("context", "word", "n", "weight")])
                size += batch.num_rows
            if size >= BLOCK_TOKENS:
                yield rows()
                held, size = [], 0
        if held:
            yield rows()

    return run


def _table(model: BackoffModel, kind: int, rows: list[tuple[int, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a bucket in order, and what each adds to a score."""
    keys = np.concatenate([unpack_keys(k, n) for n, k, _ in rows])
    width = 3 if kind == RARE_CONTEXTS else 1
    numbers = np.concatenate([unsqueeze(x, width * n, np.int64).reshape(width, n) for n, _, x in rows], axis=1)
    if kind == WORD_TABLE:
        return keys, np.log10(numbers[0] + 1)
    if kind == PAIR_TABLE:
        return keys, model.common_pair_gains(keys, numbers[0])
    gains = numbers[0].view(float)
    if kind == RARE_CONTEXTS:
        order = np.argsort(keys, kind="stable")
        context, (word, n, weight) = keys[order].view(np.int64), numbers[:, order]
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        logs = model.context_logs(*(np.add.reduceat(x, first) for x in (n, model.freed(n), weight)))
        log_total, log_backoff = (np.repeat(x, np.diff(first, append=len(n))) for x in logs)
        keys = np.concatenate((_rare_keys(context, word), _rare_keys(context[first], np.full(len(first), ANY))))
        gains = np.concatenate((model.gains(n, weight, log_total, log_backoff), logs[1]))
    order = np.argsort(keys)
    return keys[order], gains[order]


def _answer(shared):
    """Add up, for each block, what its documents gain from a bucket; pass on what they know already."""

    def run(batches):
        model: BackoffModel = shared.value
        bucket, held, rows, table, gains = None, None, [], None, None
        for batch in batches:
            answers = []
            for kind, block, b, n, keys, numbers in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if kind == KNOWN:
                    answers.append((kind, block, b, n, keys, numbers))
                elif kind != ASKED:
                    if b != bucket:
                        bucket, held, rows = b, kind, []
                    rows.append((n, keys, numbers))
                elif b == bucket:
                    if rows:
                        (table, gains), rows = _table(model, held, rows), []
                    keys, docs = unpack_keys(keys, n), unsqueeze(numbers, n, np.int64)
                    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
                    known = table[at] == keys
                    if known.any():
                        count, gain = np.bincount(docs[known]), np.bincount(docs[known], weights=gains[at[known]])
                        some = np.flatnonzero(count)
                        values = squeeze(np.concatenate((count[some], gain[some].view(np.int64))))
                        answers.append((held, block, b, len(some), pack_keys(some.astype(np.uint64)), values))
            if answers:
                yield _messages(answers)

    return run


def _gather(batches):
    """Each block's documents with all that they know and gain; what they know comes first."""
    facts = None

    def scored() -> pa.RecordBatch:
        ids, n_tokens, n_known, base, score = facts
        columns = [pa.array(ids, mask=ids == NO_ID), *map(pa.array, (n_tokens, n_known, base.view(float), score.view(float)))]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCORES.split(", ")])

    for batch in batches:
        for kind, n, keys, numbers in zip(*(batch[c].to_pylist() for c in ("kind", "n", "keys", "numbers"))):
            if kind == KNOWN:
                if facts is not None:
                    yield scored()
                facts = unsqueeze(numbers, 5 * n, np.int64).reshape(5, n).copy()
                continue
            docs, values = unpack_keys(keys, n).astype(np.int64), unsqueeze(numbers, 2 * n, np.int64)
            facts[4].view(float)[docs] += values[n:].view(float)
            if kind == WORD_TABLE:
                facts[2][docs] += values[:n]
                facts[3].view(float)[docs] += values[n:].view(float)
    if facts is not None:
        yield scored()


def score_texts(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, model: BackoffModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row's whole text.

    Scores are logarithms to base ten of the text's probability, by single words that each count one more
    than seen (``base_score``) and by the model. ``n_known`` tokens occur in the training texts. Null is
    an empty text, whose only token is its end. Ids are whole numbers or null and may repeat.
    ``docs`` must be read from storage, so that a repeated task sees the same rows in the same order.
    """
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    tables = [(WORD_TABLE, "words"), (PAIR_TABLE, "pairs")]
    messages = rows.mapInArrow(_ask(shared), _MESSAGE)
    for kind, name in tables:
        table = spark.read.parquet(f"{model.folder}/{name}")
        messages = messages.union(table.select(F.lit(kind).alias("kind"), F.lit(0).cast("long").alias("block"), *table.columns))
    messages = messages.union(spark.read.parquet(f"{model.folder}/rare_pairs").mapInArrow(_deal_rare_pairs(shared), _MESSAGE))
    answers = messages.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(_answer(shared), _MESSAGE)
    by_block = answers.repartition("block").sortWithinPartitions("block", F.desc("kind"))
    return by_block.mapInArrow(_gather, _SCORES).withColumnRenamed("id", doc_id)


def _remainder(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7, F.lit(0))


def documents_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_backoff(spark, docs.where(_remainder(F.col("doc_id")) != 2), "text", run_folder(spark, "backoff"))
    return score_texts(spark, docs, "doc_id", "text", model).select(
        "doc_id",
        (_remainder(F.col("doc_id")) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
