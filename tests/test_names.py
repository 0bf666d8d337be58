"""Spellings that differ by a typo become one series; sets are made up for the test."""

import datetime as dt
from decimal import Decimal

from liftlog.plans import analytics, marts, names, staging
from liftlog.schemas import WORKOUT_SETS

AT = dt.datetime(2026, 1, 1)


def _set(athlete, day, exercise, weight, number=1):
    return (athlete, dt.date(2026, 1, day), "pull", exercise, "left", number, Decimal(weight), 6, AT)


def test_typos_join_their_series(spark):
    rows = [_set(1, 1, "single arm row", 50), _set(1, 2, "single arm rwo", 60), _set(1, 2, "single arm row", 55, 2), _set(1, 3, "single arm row", 58)]
    rows += [_set(2, 1, "squat", 10), _set(2, 2, "squats", 10), _set(2, 3, "bench press", 10)]
    staged = staging.stg_workout_log(spark.createDataFrame(rows, WORKOUT_SETS))
    mapping = names.unified_names(staged, analytics.exercise_name_clusters(staged))
    assert {r["exercise"]: (r["name"], r["sets"]) for r in mapping.collect()} == {
        "single arm row": ("single arm row", 3),
        "single arm rwo": ("single arm row", 1),
        "squat": ("squat", 1),
        "squats": ("squat", 1),
        "bench press": ("bench press", 1),
    }
    renamed = names.rename_exercises(staged, mapping)
    assert renamed.columns == staged.columns and renamed.count() == len(rows)
    assert all(r["is_unilateral"] for r in renamed.where("athlete_id = 1").collect())
    history = marts.fct_pr_tracker(marts.fct_workout_session(renamed)).where("athlete_id = 1").orderBy("logged_date").collect()
    assert [(r["logged_date"].day, int(r["max_weight_lbs"]), r["is_weight_pr"], r["total_reps"]) for r in history] == [(1, 50, True, 6), (2, 60, True, 12), (3, 58, False, 6)]
