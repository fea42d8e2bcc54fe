"""Numeric column helpers: half-up rounding and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and rounded metrics are summed in this exact decimal type so the total does not depend
# on the order in which partitions are combined. Values that it can't hold are left out.
EXACT_SUM_TYPE = "decimal(30,9)"


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Computed on the binary value as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` so the result is
    the same in every engine; Spark's ``round`` rounds the shortest decimal text instead, which
    differs on values such as 1.005.
    """
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Sum a double column as an exact decimal and return a double."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.try_cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column computed from an exact decimal sum (nulls skipped)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half up; null when ``whole`` is 0 or null."""
    return round_half_up(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)
