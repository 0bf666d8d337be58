"""Ranks and medians from value counts instead of sorting whole groups.

A group (every athlete doing one exercise, every reading of one athlete) can
be very large, but the number of *distinct* values in it is bounded by the
value's type (a ``decimal(6,2)`` has at most a million values).  These
operators count rows per distinct value with a partial aggregate, run the
window over the distinct values, and join the result back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per distinct non-NULL ``value`` in each group, with the count of rows below it and the group size."""
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("value_rows"))
    below = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        value,
        "value_rows",
        F.coalesce(F.sum("value_rows").over(below), F.lit(0)).alias("rows_below"),
        F.sum("value_rows").over(group).alias("group_rows"),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Returns ``keys + [median]`` as a decimal with one more place than the input.
    """
    keys = list(keys)
    vc = value_counts(df, keys, value)
    n = F.col("group_rows")
    lo_idx = F.floor((n - 1) / 2)
    hi_idx = F.floor(n / 2)
    start = F.col("rows_below")
    end = F.col("rows_below") + F.col("value_rows")
    v = F.col(value)
    picked = vc.groupBy(*keys).agg(
        F.max(F.when((start <= lo_idx) & (lo_idx < end), v)).alias("_lo"),
        F.max(F.when((start <= hi_idx) & (hi_idx < end), v)).alias("_hi"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / F.lit(2)).alias("median"))
