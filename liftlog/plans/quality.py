"""Data-quality audits over the raw tables and staged relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.functions.dates import utc_date
from liftlog.functions.text import normalize_text
from liftlog.operators import valuecounts
from liftlog.plans.marts import SESSION_KEYS
from liftlog.plans.staging import kept_set_condition
from liftlog.schemas import BOARD_DAY_TYPES, SINGLE_SET_EXERCISES, TEXT_LIMITS, WORKOUT_SETS

RAW_WORKOUT_COLUMNS = tuple(f.name for f in WORKOUT_SETS.fields)


def dropped_sets(raw: DataFrame) -> DataFrame:
    """Raw workout rows that staging drops, with the NULL columns that cause it."""
    reasons = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("date", "exercise", "set_number")]
        )
    )
    return raw.where(~kept_set_condition()).select(*RAW_WORKOUT_COLUMNS, reasons.alias("reasons"))


def duplicate_sets(raw: DataFrame) -> DataFrame:
    """Distinct raw rows stored more than once (all nine columns, NULL equal to NULL)."""
    return (
        raw.groupBy(*RAW_WORKOUT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_entries(raw: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per athlete: dated rows, rows entered ``lag_days`` or more days after their date, and the longest lag."""
    lag = F.datediff(utc_date(F.col("entered_at")), F.col("date"))
    is_late = lag >= lag_days
    return (
        raw.where(F.col("date").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("dated_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max(F.when(is_late, lag)).cast("int").alias("max_lag_days"),
        )
    )


def text_variants(raw: DataFrame) -> DataFrame:
    """Raw spellings that staging normalisation changes, with their row counts."""
    cols = ("day_type", "exercise", "side")
    values = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])).alias(
            "v"
        )
    ).select("v.*")
    normalized = normalize_text(F.col("raw_value"))
    return (
        values.where(F.col("raw_value").isNotNull() & (normalized != F.col("raw_value")))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "raw_value", normalize_text(F.col("raw_value")).alias("normalized_value"), "rows")
    )


def overlong_values(raw: DataFrame, limits: dict = TEXT_LIMITS) -> DataFrame:
    """Raw text values longer than the declared column limits (in code points)."""
    items = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    return (
        raw.select("athlete_id", "date", "entered_at", F.explode(items).alias("v"))
        .where(F.col("v.length") > F.col("v.limit"))
        .select("athlete_id", "date", "entered_at", "v.column_name", F.col("v.length").cast("int").alias("length"))
    )


def side_mismatch(sessions: DataFrame) -> DataFrame:
    """Sessions whose side contradicts the exercise (unilateral without left/right, bilateral with a side)."""
    side = F.col("side")
    uni = F.col("is_unilateral")
    bad = (uni & ~F.coalesce(side.isin("left", "right"), F.lit(False))) | (~uni & side.isNotNull())
    return sessions.where(bad).select(
        "athlete_id", "logged_date", "day_type", "exercise", "side", "is_unilateral", "sets_completed"
    )


def repeated_weigh_in_dates(staged_weights: DataFrame) -> DataFrame:
    """Dates with two or more staged weigh-ins, with their spread."""
    return (
        staged_weights.groupBy("athlete_id", "logged_date")
        .agg(
            F.count(F.lit(1)).alias("weigh_ins"),
            F.min("weight_lbs").alias("min_weight_lbs"),
            F.max("weight_lbs").alias("max_weight_lbs"),
        )
        .where(F.col("weigh_ins") >= 2)
        .withColumn("spread_lbs", (F.col("max_weight_lbs") - F.col("min_weight_lbs")).cast("decimal(6,2)"))
    )


def null_profile(tables: dict) -> DataFrame:
    """NULL counts of every column of each table, with the table's row count.

    One aggregation pass per table; the per-column counts are unpivoted
    afterwards.  ``tables`` maps a table name to its DataFrame.
    """
    out = None
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(df.columns)],
        )
        items = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls")) for i, c in enumerate(df.columns)]
        )
        part = counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(items).alias("v"))
        part = part.select("table_name", "v.column_name", "rows", "v.nulls")
        out = part if out is None else out.unionByName(part)
    return out


def body_weight_outliers(staged_weights: DataFrame, tolerance: str = "0.25") -> DataFrame:
    """Weigh-ins more than 25% away from the athlete's exact median weight.

    The median comes from counts per distinct weight, so an athlete with a
    huge number of readings is never sorted in one task.
    """
    med = valuecounts.exact_median(staged_weights, ["athlete_id"], "weight_lbs")
    joined = staged_weights.join(med, "athlete_id")
    w = F.col("weight_lbs")
    m = F.col("median")
    far = F.abs(w - m) > m * F.lit(tolerance).cast("decimal(3,2)")
    return joined.where(far).select(
        "athlete_id",
        "logged_date",
        "weight_lbs",
        m.cast("double").alias("median_lbs"),
        F.try_divide(w.cast("double"), m.cast("double")).alias("ratio"),
    )


def future_dated_rows(raw: DataFrame) -> DataFrame:
    """Raw workout rows dated after the UTC day they were entered."""
    entered_day = utc_date(F.col("entered_at"))
    return raw.where(F.col("date") > entered_day).select(
        "athlete_id",
        "date",
        "exercise",
        "entered_at",
        F.datediff(F.col("date"), entered_day).alias("days_ahead"),
    )


def _tested(table: str, counts: DataFrame, tests: list[str]) -> DataFrame:
    """A row per test from one row of failure counts; ``rows_checked`` and failures of an empty table are 0."""
    rows = [F.struct(F.lit(t).alias("test_name"), F.coalesce(t, F.lit(0)).cast("long").alias("failures")) for t in tests]
    checked = F.coalesce("rows_checked", F.lit(0)).cast("long").alias("rows_checked")
    return counts.select(checked, F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "test_name", "rows_checked", "failures", (F.col("failures") == 0).alias("passed")
    )


def _uniqueness(table: str, df: DataFrame, keys: Sequence[str], test: str) -> DataFrame:
    """Every row of a repeated key fails; NULL equals NULL."""
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counts = copies.agg(F.sum("n").alias("rows_checked"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias(test))
    return _tested(table, counts, [test])


def data_tests(staged_sets: DataFrame, staged_weights: DataFrame, sessions: DataFrame) -> DataFrame:
    """The logs' column rules as tests: rows checked and rows that break each rule.

    NULL breaks only the not-null rules.
    """
    one_set = F.col("exercise").isin(list(SINGLE_SET_EXERCISES))
    broken = {
        "day_type_known": ~F.col("day_type").isin(list(BOARD_DAY_TYPES)),
        "side_known": ~F.col("side").isin("left", "right"),
        "set_number_known": ~F.col("set_number").isin(1, 2) | (one_set & (F.col("set_number") != 1)),
        "weight_not_null": F.col("weight_lbs").isNull(),
        "reps_not_null": F.col("reps").isNull(),
    }
    counts = staged_sets.agg(F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(rule).alias(t) for t, rule in broken.items()])
    return (
        _tested("stg_workout_log", counts, list(broken))
        .unionByName(_uniqueness("stg_weight_log", staged_weights, ("athlete_id", "logged_date"), "date_unique"))
        .unionByName(_uniqueness("fct_workout_session", sessions, SESSION_KEYS, "session_unique"))
    )
