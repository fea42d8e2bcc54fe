"""Running sums over a total order, without gathering a group or the whole table in one task.

Rows are dealt into buckets that are small by construction. Each bucket is summed first, a running
sum over the short table of buckets gives what lies before each one, and a window inside the
bucket adds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_sum(
    rows: DataFrame, value: Column, group: Sequence[str], bucket: str, order: Sequence[Column], name: str
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` up to and including each row of its group.

    Rows are ordered by ``bucket`` and then by ``order``. ``group`` and ``bucket`` columns must
    not be null; wrap nullable columns in a struct.
    """
    keys = [*group, bucket]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(before, keys).withColumn(name, F.col("_before") + F.sum(value).over(inside)).drop("_before")


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """A hash of all of a row's columns, to break ties alike in every run."""
    columns = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(F.lit(seed), *columns)
