"""Windows over an exercise series: sessions of one (athlete, exercise, side).

A series holds at most one session per date and day type, so its size is
bounded by the calendar, not by the number of logged sets; partitioning by
the series key keeps every window partition small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("athlete_id", "exercise", "side")


def series_order(keys: Sequence[str] = SERIES_KEYS) -> Window:
    """Sessions of a series by date, then day type ascending with NULL last."""
    return Window.partitionBy(*keys).orderBy(F.col("logged_date").asc(), F.col("day_type").asc_nulls_last())


def earlier_sessions(keys: Sequence[str] = SERIES_KEYS) -> Window:
    """All strictly earlier sessions of the series."""
    return series_order(keys).rowsBetween(Window.unboundedPreceding, -1)


def previous_best(col: str, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Largest non-NULL value among strictly earlier sessions; NULL if none."""
    return F.max(col).over(earlier_sessions(keys))


def previous_session(col: str, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Value in the preceding session of the series."""
    return F.lag(col, 1).over(series_order(keys))


def weight_rank(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Rank in the whole series: NULL weight first, heavier first, then earlier date; ties share."""
    w = Window.partitionBy(*keys).orderBy(F.col("max_weight_lbs").desc_nulls_first(), F.col("logged_date").asc())
    return F.rank().over(w)
