"""Exact decimal arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    Spark's ``avg`` on decimals rounds to six places before any later
    rounding; dividing the exact decimal sum by the count keeps up to 23
    places, so the final rounding sees the exact mean.  NULL when ``count``
    is zero or ``total`` is NULL.
    """
    return F.round(F.try_divide(total, count), scale).cast(f"decimal({precision},{scale})")


def round_half_up_int(x: Column) -> Column:
    """Round a double to an integer with halves going up (towards +infinity)."""
    return F.floor(x + F.lit(0.5)).cast("int")
