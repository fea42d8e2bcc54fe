"""Write a corpus as shards of token ids, and read them back.

Documents are sorted by id over the cluster. Each task encodes its range and writes files of a few
million tokens, each a wavelet matrix. A table beside the files lists those of the tasks that
succeeded, in order; files of lost or repeated tasks are in no list and are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.vocabulary import DistinctEncoder, in_a_row
from chatpulse.llm.wavelet import dump_shard, load_shard
from chatpulse.llm.words import pieces, text_bytes
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import read_table

#: A file is closed at the first document that reaches this many tokens.
SHARD_TOKENS = 1 << 22

LETTER, STOP, BLANK = np.zeros((3, 256), bool)
LETTER[[c for c in range(128) if chr(c).isalpha()]] = True
STOP[list(b".,:;!?|\n")] = True
BLANK[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where no token of a byte-level vocabulary with the usual split pattern can reach across.

    These are: before a space that follows no white space, between a letter and a stop, and between
    a single line break and a letter. White space beyond ASCII has two bytes, the first 0xC2, or three,
    of which the first two tell enough.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        last, this = data[:-1], data[1:]
        cut[1:-1] = (this == 0x20) & ~BLANK[last] | STOP[this] & LETTER[last]
        cut[2:-1] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
        cut[3:-1] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & np.isin(data[1:-2], (0x80, 0x81, 0x9A)))
        cut[2:-1] |= (LETTER[this] & (last == 10))[1:] & ~BLANK[data[:-2]] & (data[:-2] < 0x80)
    return cut


def _texts(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The strings between borders in UTF-8 bytes."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(borders)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(borders) - 1, buffers)


class TextEncoder:
    """Whole texts to ids of a byte-level vocabulary, encoding each distinct word once."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(file)
        # The special tokens' own strings must not be cut apart.
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._encode = lambda texts: in_a_row([e.ids for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])
        # A token of a byte-level vocabulary has one character for each byte.
        vocabulary = tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = DistinctEncoder(self._encode_joined)

    def _holds_special(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for special in self._special:
            found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        return found

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as few texts, joined where no token can reach across."""
        data, offsets = text_bytes(words)
        apart = ~_cuts(data)[offsets]
        apart[[0, -1]] = True
        texts = _texts(data, offsets[apart])
        if self._holds_special(texts).any():
            return self._encode(words)
        ids, _ = self._encode(texts)
        return ids, np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), offsets, "right"))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each has. Null is an empty text."""
        texts = pc.fill_null(texts, "")
        data, offsets = text_bytes(texts)
        cut = _cuts(data)
        for i in np.flatnonzero(self._holds_special(texts)):
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        borders = np.flatnonzero(cut)
        ids, count = self._words(_texts(data, borders))
        before = np.concatenate(([0], np.cumsum(count)))
        return ids, np.diff(before[np.searchsorted(borders, offsets)])


@lru_cache(maxsize=1)
def _encoder(file: str) -> TextEncoder:
    """The worker's encoder, which keeps the words it has seen from task to task."""
    return TextEncoder(file)


def _write(file: str, folder: str, end_id: int):
    def run(batches):
        from pyarrow import fs

        encoder, (store, base) = _encoder(file), fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        partition, attempt, part = TaskContext.get().partitionId(), uuid.uuid4().hex[:12], 0
        held, size = [], 0

        def close() -> pa.RecordBatch:
            docs, lengths, ids = map(np.concatenate, zip(*held))
            name = f"{partition:06d}-{part:06d}-{attempt}.ids"
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(dump_shard(docs, lengths, ids))
            return pa.RecordBatch.from_pydict({"file": [name], "tokens": [len(ids)]})

        for piece in pieces(batches, "text"):
            ids, length = encoder(piece["text"])
            end = np.cumsum(length)
            ids, length = np.insert(ids, end, end_id), length + 1
            docs, end = pc.fill_null(piece["id"], -1).to_numpy(), np.cumsum(length)
            start = 0
            while start < len(length):
                done = end[start - 1] if start else 0
                stop = min(len(length), int(np.searchsorted(end, done + SHARD_TOKENS - size)) + 1)
                held.append((docs[start:stop], length[start:stop], ids[done : end[stop - 1]]))
                size, start = size + int(end[stop - 1] - done), stop
                if size >= SHARD_TOKENS:
                    yield close()
                    held, size, part = [], 0, part + 1
        if held:
            yield close()

    return run


def write_token_shards(docs: DataFrame, doc_id: str, text: str, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Encode all texts, in order of their ids, into files under ``folder``/ids.

    ``folder`` must be new and shared by the cluster. Each document ends with ``end_id``; null and
    empty texts hold nothing else. Ids are whole numbers; a null id comes first and is written as -1.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(_write(tokenizer_file, f"{folder}/ids", end_id), "file string, tokens long")
    files.write.parquet(f"{folder}/files")


def _read(batches):
    for batch in batches:
        for name, content, before in zip(batch["file"].to_pylist(), batch["content"], batch["before"].to_pylist()):
            docs, lengths, matrix = load_shard(content.as_buffer().to_pybytes())
            ids = matrix.ids().astype("<u4")
            end = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(end - lengths, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(before + end - lengths), pa.array(lengths), pa.array(sums, pa.int64()), pa.array([name] * len(docs))],
                ["id", "start", "n_tokens", "ids_crc32", "file"],
            )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: where its ids start in the corpus, their number and checksum."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.ids")
    found = reader.load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return found.join(files, "file").select("file", "content", "before").mapInArrow(_read, "id long, start long, n_tokens long, ids_crc32 long, file string")


def documents_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus' shards of token ids."""
    folder = run_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_shards(spark, folder).withColumnRenamed("id", "doc_id")
