"""Staging: clean raw rows into typed, normalised relations.

Staging is recomputed from the raw tables on every read (published as a
view); the marts are built from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.functions.text import normalize_text
from liftlog.schemas import DEFAULT_EXPECTED_SETS, SINGLE_SET_EXERCISES, UNILATERAL_EXERCISES

STAGED_WORKOUT_COLUMNS = (
    "athlete_id",
    "logged_date",
    "day_type",
    "exercise",
    "side",
    "set_number",
    "weight_lbs",
    "reps",
    "is_unilateral",
    "expected_sets",
    "set_volume_lbs",
)


def kept_set_condition():
    """A raw set is kept when date, exercise and set number are present (tested before trimming)."""
    return F.col("date").isNotNull() & F.col("exercise").isNotNull() & F.col("set_number").isNotNull()


def kept_weight_condition() -> Column:
    """A raw weigh-in is kept when date and weight are present."""
    return F.col("date").isNotNull() & F.col("weight_lbs").isNotNull()


def exercise_rules(
    exercise: Column, unilateral: Sequence[str] = UNILATERAL_EXERCISES, single_set: Sequence[str] = SINGLE_SET_EXERCISES
) -> tuple[Column, Column]:
    """``is_unilateral`` and ``expected_sets`` of a normalised exercise name."""
    sets = F.when(exercise.isin(list(single_set)), F.lit(1)).otherwise(F.lit(DEFAULT_EXPECTED_SETS)).cast("int")
    return exercise.isin(list(unilateral)).alias("is_unilateral"), sets.alias("expected_sets")


def stg_workout_log(
    raw: DataFrame,
    unilateral: Sequence[str] = UNILATERAL_EXERCISES,
    single_set: Sequence[str] = SINGLE_SET_EXERCISES,
) -> DataFrame:
    """Clean raw workout sets.

    Drops rows lacking date, exercise or set number; normalises day type,
    exercise and side; flags unilateral exercises and the expected set count
    by exact name; computes the set volume exactly (weight x reps, NULL if
    either is NULL).  Repeated rows stay repeated.
    """
    exercise = normalize_text(F.col("exercise"))
    weight = F.col("weight_lbs").cast("decimal(6,2)")
    return raw.where(kept_set_condition()).select(
        F.col("athlete_id"),
        F.col("date").alias("logged_date"),
        normalize_text(F.col("day_type")).alias("day_type"),
        exercise.alias("exercise"),
        normalize_text(F.col("side")).alias("side"),
        F.col("set_number").cast("int").alias("set_number"),
        weight.alias("weight_lbs"),
        F.col("reps").cast("int").alias("reps"),
        *exercise_rules(exercise, unilateral, single_set),
        (weight * F.col("reps").cast("int")).cast("decimal(17,2)").alias("set_volume_lbs"),
    )


def stg_weight_log(raw: DataFrame) -> DataFrame:
    """Clean raw weigh-ins: keep rows with both a date and a weight, unchanged otherwise."""
    return raw.where(kept_weight_condition()).select(
        "athlete_id",
        F.col("date").alias("logged_date"),
        F.col("weight_lbs").cast("decimal(5,2)").alias("weight_lbs"),
    )
