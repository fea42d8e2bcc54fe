"""Exact quantiles over very large groups without collecting any group into memory.

Both definitions pick an actual value of the group. Over the ``n`` non-null values sorted
ascending and counted from 0:

* nearest rank: index ``floor((n - 1) * q + 0.5)``
* discrete (SQL ``percentile_disc``): index ``ceil(n * q) - 1``

The plan is a histogram: rows are first aggregated to ``(keys, value) -> count`` (map-side
combined, so a group holding a third of all rows shrinks to its distinct values), a running
count over each group's histogram gives every value's rank range, and the wanted value is the
smallest one whose running count passes the index. Latencies are integer milliseconds, so a
group's histogram is bounded by its number of distinct values, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING = "_q_running"
TOTAL = "_q_total"


def with_running_counts(hist: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Add each histogram row's running count of non-null values and its group's total.

    Both windows share one partitioning and ordering, so Spark plans one exchange and one sort.
    """
    nn = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return hist.withColumn(RUNNING, F.sum(nn).over(running)).withColumn(TOTAL, F.sum(nn).over(whole))


def nearest_rank_index(q: float) -> Column:
    return F.floor((F.col(TOTAL) - F.lit(1)).cast("double") * F.lit(q) + F.lit(0.5))


def discrete_index(q: float) -> Column:
    return F.ceil(F.col(TOTAL).cast("double") * F.lit(q)) - F.lit(1)


def pick(value: str, index: Column) -> Column:
    """Aggregate over a group's histogram rows: the value at the given 0-based index."""
    return F.min(F.when(F.col(value).isNotNull() & (F.col(RUNNING) > index), F.col(value)))


def nearest_rank(value: str, q: float) -> Column:
    return pick(value, nearest_rank_index(q))


def discrete(value: str, q: float) -> Column:
    return pick(value, discrete_index(q))
