"""Marts: body-weight history, workout sessions and the personal-record tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.functions.numeric import exact_mean
from liftlog.operators import sequence, series
from liftlog.schemas import REP_RANGE, ROLLING_ROWS

SESSION_KEYS = ("athlete_id", "logged_date", "day_type", "exercise", "side")

SESSION_COLUMNS = (
    "athlete_id",
    "logged_date",
    "day_type",
    "exercise",
    "side",
    "is_unilateral",
    "expected_sets",
    "sets_completed",
    "total_reps",
    "max_weight_lbs",
    "avg_weight_lbs",
    "total_volume_lbs",
    "all_sets_in_rep_range",
    "completed_all_sets",
)

PR_COLUMNS = (
    "athlete_id",
    "logged_date",
    "exercise",
    "side",
    "max_weight_lbs",
    "prev_best_weight_lbs",
    "total_volume_lbs",
    "prev_best_volume_lbs",
    "total_reps",
    "weight_rank",
    "is_weight_pr",
    "weight_pr_increase_lbs",
)


def session_aggregates(rep_range: tuple[int, int] = REP_RANGE) -> list:
    """The per-session aggregates over staged sets (all merge map-side)."""
    lo, hi = rep_range
    return [
        F.count(F.lit(1)).alias("sets_completed"),
        F.sum("reps").cast("bigint").alias("total_reps"),
        F.max("weight_lbs").alias("max_weight_lbs"),
        F.sum("weight_lbs").alias("_weight_sum"),
        F.count("weight_lbs").alias("_weight_n"),
        F.sum("set_volume_lbs").cast("decimal(27,2)").alias("total_volume_lbs"),
        F.bool_and(F.col("reps").between(lo, hi)).alias("all_sets_in_rep_range"),
    ]


def finish_sessions(agg: DataFrame) -> DataFrame:
    """Turn session aggregates into the published session columns."""
    return agg.select(
        *SESSION_KEYS,
        "is_unilateral",
        "expected_sets",
        "sets_completed",
        "total_reps",
        "max_weight_lbs",
        exact_mean(F.col("_weight_sum"), F.col("_weight_n"), 2, 7).alias("avg_weight_lbs"),
        "total_volume_lbs",
        "all_sets_in_rep_range",
        (F.col("sets_completed") == F.col("expected_sets")).alias("completed_all_sets"),
    )


def fct_workout_session(stg_sets: DataFrame, rep_range: tuple[int, int] = REP_RANGE) -> DataFrame:
    """Roll staged sets up into sessions (one per athlete, date, day type, exercise, side).

    NULL day type or side is a group of its own.  Partial aggregation runs
    before the shuffle, so a session with very many sets (a shared login)
    costs one row per task, not one row per set.
    """
    agg = stg_sets.groupBy(*SESSION_KEYS, "is_unilateral", "expected_sets").agg(*session_aggregates(rep_range))
    return finish_sessions(agg)


def pr_history(sessions: DataFrame) -> DataFrame:
    """Every session with its series' previous bests, weight rank and PR flag.

    Keeps ``day_type`` and the session columns so later reports can order
    and aggregate without recomputing the windows.  Both windows share the
    series partitioning, so Spark plans one exchange and two sorts.
    """
    prev_weight = series.previous_best("max_weight_lbs")
    out = sessions.select(
        "*",
        prev_weight.alias("prev_best_weight_lbs"),
        series.previous_best("total_volume_lbs").alias("prev_best_volume_lbs"),
        series.weight_rank().alias("weight_rank"),
        F.row_number().over(series.series_order()).alias("series_position"),
    )
    weight = F.col("max_weight_lbs")
    prev = F.col("prev_best_weight_lbs")
    return out.withColumn(
        "is_weight_pr",
        F.when(prev.isNull(), F.lit(True)).when(weight > prev, F.lit(True)).otherwise(F.lit(False)),
    ).withColumn(
        "weight_pr_increase_lbs", (weight - F.coalesce(prev, weight)).cast("decimal(7,2)")
    )


def fct_pr_tracker(sessions: DataFrame) -> DataFrame:
    """Personal-record history: one row per session with previous bests, rank and PR flag."""
    return pr_history(sessions).select(*PR_COLUMNS)


def fct_daily_weight(stg_weights: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Body-weight history with a trailing ``rows``-row mean and the change since the previous reading.

    Rows of an athlete are ordered by date, then weight ascending.  The mean
    covers rows, whatever the date gaps or repeated dates, and is rounded
    half away from zero from the exact mean.  Also returns ``position``
    (0-based, per athlete), which the weight endpoint serves.
    """
    keys = ["athlete_id"]
    runs = sequence.run_offsets(stg_weights, keys, "logged_date", "weight_lbs")
    expanded = sequence.expand_runs(runs, halo=rows - 1)
    frame = sequence.trailing_frame(keys, rows)
    weight = F.col("weight_lbs")
    out = expanded.select(
        "athlete_id",
        "logged_date",
        "weight_lbs",
        "position",
        "is_halo",
        exact_mean(F.sum(weight).over(frame), F.count(weight).over(frame), 2, 6).alias("weight_7day_avg_lbs"),
        (weight - sequence.previous_value("weight_lbs", keys)).cast("decimal(6,2)").alias("weight_change_lbs"),
    )
    return out.where(~F.col("is_halo")).drop("is_halo")


DAILY_WEIGHT_COLUMNS = ("athlete_id", "logged_date", "weight_lbs", "weight_7day_avg_lbs", "weight_change_lbs")
