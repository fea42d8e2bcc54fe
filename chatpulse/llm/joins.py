"""Join rows with a summary of one row per key, whatever share of the rows a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A summary of no more keys than this is sent to all executors.
SMALL_ROWS = 1 << 17

#: With more keys, each key's rows are dealt to this many tasks.
SALTS = 16


def join_small(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``summary``; null is a key like any other.

    ``summary`` has one row of a few numbers per key at most. Rows whose key it lacks keep nulls.
    """
    right = summary.withColumnRenamed(key, "_key")
    if summary.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        return rows.join(F.broadcast(right), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    copies = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return salted.join(copies, same, "left").drop("_key", "_salt", "_copy")
