"""Column expressions shared by every plan (pure JVM-side functions)."""

from liftlog.functions.dates import days_between, month_start, utc_date, week_start
from liftlog.functions.numeric import exact_mean, round_half_up_int
from liftlog.functions.text import display_name, exercise_label, normalize_text, recency_text, urgency_bucket

__all__ = [
    "days_between",
    "display_name",
    "exact_mean",
    "exercise_label",
    "month_start",
    "normalize_text",
    "recency_text",
    "round_half_up_int",
    "urgency_bucket",
    "utc_date",
    "week_start",
]
