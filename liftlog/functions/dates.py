"""Date expressions; all are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)


def as_date_literal(as_of) -> Column:
    """A reporting date given as ``date``, ISO text, a Column, or None for today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.to_date(F.lit(str(as_of)))
