"""Text expressions: normalisation, display labels and board wording."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces, then lower-case.

    Tabs, no-break spaces and inner spaces are kept, and a value made only of
    spaces becomes the empty string (never NULL).
    """
    return F.lower(F.trim(c))


def exercise_label(exercise: Column, side: Column) -> Column:
    """``exercise (side)`` when a side is present (an empty side included), else the exercise."""
    return F.when(side.isNotNull(), F.concat(exercise, F.lit(" ("), side, F.lit(")"))).otherwise(exercise)


def display_name(label: Column) -> Column:
    """A label as shown on the board: underscores become spaces."""
    return F.translate(label, "_", " ")


def urgency_bucket(days: Column) -> Column:
    """Staleness bucket of a day count: no_data, fresh (<= 7), warning (<= 14) or stale."""
    return (
        F.when(days.isNull(), F.lit("no_data"))
        .when(days <= 7, F.lit("fresh"))
        .when(days <= 14, F.lit("warning"))
        .otherwise(F.lit("stale"))
    )


def recency_text(days: Column) -> Column:
    """How long ago progress was made, in words."""
    return (
        F.when(days.isNull(), F.lit("no data yet"))
        .when(days == 0, F.lit("progressed today!"))
        .when(days == 1, F.lit("1 day ago"))
        .otherwise(F.concat(days.cast("string"), F.lit(" days ago")))
    )
