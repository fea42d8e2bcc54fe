"""Shuffle rows into equal shards by a permutation that can be computed for any single row.

Rows get gapless global numbers. A Feistel network permutes the numbers: it cuts a number into two
digits of bases near the square root of the row count and mixes one digit into the other, round by
round. The bases' product may exceed the row count; a number that lands beyond it is permuted again
until it falls inside. The permuted number gives shard and slot, and the inverse finds the row that
fills a slot, without any table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.ordering import row_hash, running_sum
from chatpulse.sources.tables import read_table

ROUNDS = 4

#: Rows are numbered by bucket, and inside a bucket by key. Changing this changes all numbers.
BUCKETS = 16384


def _bases(n_rows: int) -> tuple[int, int]:
    low = max(1, math.isqrt(n_rows))
    return low, max(1, -(-n_rows // low))


def _mixed(digit: Column, turn: int, seed: int, base: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), digit), F.lit(base))


def _permuted(number: Column, n_rows: int, seed: int) -> Column:
    low, high = _bases(n_rows)
    left = F.pmod(number, F.lit(low))
    right = ((number - left) / low).cast("long")
    for turn in range(ROUNDS):
        base = (low, high)[turn % 2]
        left, right = right, F.pmod(left + _mixed(right, turn, seed, base), F.lit(base))
    return right * low + left


def _unpermuted(number: Column, n_rows: int, seed: int) -> Column:
    low, high = _bases(n_rows)
    left = F.pmod(number, F.lit(low))
    right = ((number - left) / low).cast("long")
    for turn in reversed(range(ROUNDS)):
        base = (low, high)[turn % 2]
        left, right = F.pmod(right - _mixed(left, turn, seed, base), F.lit(base)), left
    return right * low + left


def _walked(number: Column, n_rows: int, step) -> Column:
    """Take ``step`` until the number is below ``n_rows``.

    The numbers beyond it are fewer than the square root of ``n_rows``, and a walk passes each of
    them once at most, so a loop of that length always ends inside.
    """
    low, high = _bases(n_rows)
    first, beyond = step(number), low * high - n_rows
    if beyond <= 0:
        return first
    again = F.aggregate(F.sequence(F.lit(1), F.lit(beyond)), first, lambda x, _: F.when(x < n_rows, x).otherwise(step(x)))
    return F.when(first < n_rows, first).otherwise(again)


def shuffled_position(row_number: Column, n_rows: int, seed: int = 0) -> Column:
    """Where the row of this number (from 0) lands in the shuffled order of ``n_rows`` rows."""
    return _walked(row_number.cast("long"), n_rows, lambda x: _permuted(x, n_rows, seed))


def row_at_position(position: Column, n_rows: int, seed: int = 0) -> Column:
    """The number of the row that lands at this place: the inverse of ``shuffled_position``."""
    return _walked(position.cast("long"), n_rows, lambda x: _unpermuted(x, n_rows, seed))


def numbering_bucket(rows: DataFrame, key: str) -> Column:
    return F.pmod(F.xxhash64(key, row_hash(rows, 1)), F.lit(BUCKETS)).cast("int")


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """Add ``row_number``, gapless from 0 and the same in every run over the same rows.

    Rows are ordered by a hash bucket of the whole row, the key, and another hash of the row, so
    that rows of one key are spread like all others. Rows that are equal in all columns get
    neighbouring numbers in any order.
    """
    rows = rows.withColumns({"_bucket": numbering_bucket(rows, key), "_tie": row_hash(rows)})
    order = [F.col(key), F.col("_tie")]
    numbered = running_sum(rows, F.lit(1), [], "_bucket", order, "row_number")
    return numbered.withColumn("row_number", F.col("row_number") - 1).drop("_bucket", "_tie")


def assign_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``: a reproducible shuffle into ``n_shards`` shards.

    Shard sizes differ by one row at most, and the slots of a shard count from 0 without gaps.
    Columns of these names are replaced. Null keys are numbered like any other key, repeated rows
    get a place each, and an empty table gives an empty result.
    """
    rows = rows.drop("row_number", "shard", "slot")
    n_rows = rows.count()
    place = rows.transform(number_rows, key).withColumn(
        "_place", shuffled_position(F.col("row_number"), max(1, n_rows), seed)
    )
    shard = F.pmod("_place", F.lit(n_shards))
    return place.withColumns(
        {"shard": shard.cast("int"), "slot": ((F.col("_place") - shard) / n_shards).cast("long")}
    ).drop("_place")


def documents_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
