"""Habits, strength estimates, data tests, upload changes and name links, on small logs made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from liftlog.operators.fuzzy import edit_distance_links, own_pieces, possible_pieces
from liftlog.plans import habits, marts, quality, staging, uploads
from tests.test_semantics import D, sets, weighs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rep_records_keep_the_earliest_date_and_the_weight_pr(spark):
    staged = staging.stg_workout_log(
        sets(
            spark,
            [
                (1, D(2026, 1, 5), "push", "press", None, 1, 100, 6),
                (1, D(2026, 1, 7), "push", "press", None, 1, 100, 8),
                (1, D(2026, 1, 9), "legs", "press", None, 1, 100, 8),
                (1, D(2026, 1, 9), "legs", "press", None, 1, 100, 8),
                (1, D(2026, 1, 9), "legs", "press", None, 2, 90, 9),
                (1, D(2026, 1, 9), "legs", "press", None, 2, 120, None),
                (1, D(2026, 1, 9), "legs", "press", None, 2, None, 30),
            ],
        )
    )
    got = rows(habits.rep_prs(staged, marts.fct_pr_tracker(marts.fct_workout_session(staged))))
    assert got == [
        (1, "press", None, Decimal("100.00"), 8, D(2026, 1, 7), D(2026, 1, 5)),
        (1, "press", None, Decimal("90.00"), 9, D(2026, 1, 9), None),
    ]


def test_one_rep_max_runs_over_the_series(spark):
    staged = staging.stg_workout_log(
        sets(
            spark,
            [
                (1, D(2026, 1, 5), "push", "press", None, 1, None, 6),
                (1, D(2026, 1, 6), "push", "press", None, 1, 100, 1),
                (1, D(2026, 1, 7), None, "press", None, 1, 90, 0),
                (1, D(2026, 1, 7), "pull", "press", None, 1, 90, 6),
                (1, D(2026, 1, 8), "pull", "press", None, 1, 60, 15),
            ],
        )
    )
    got = [(r["logged_date"].day, r["day_type"], r["est_1rm_lbs"], r["best_1rm_lbs"]) for r in habits.estimated_one_rep_max(staged).collect()]
    assert sorted(got, key=repr) == sorted(
        [(5, "push", None, None), (6, "push", 100.0, 100.0), (7, "pull", 108.0, 108.0), (7, None, None, 108.0), (8, "pull", 90.0, 108.0)], key=repr
    )


def test_weekly_adherence_fills_empty_weeks_and_counts_streaks(spark):
    # Mondays: 5, 12, 19, 26 January and 2 February 2026.
    days = [5, 6, 6, 12, 18, 26, 27]
    logged = [(1, D(2026, 1, d), "push", "press", None, 1, 100, 6) for d in days] + [(1, D(2026, 3, 1), "push", "press", None, 1, 100, 6)]
    got = rows(habits.weekly_adherence(staging.stg_workout_log(sets(spark, logged)), D(2026, 2, 1), planned_days=2))
    assert got == [
        (1, D(2026, 1, 12), 2, 2, True, 2),
        (1, D(2026, 1, 19), 0, 2, False, 0),
        (1, D(2026, 1, 26), 2, 2, True, 1),
        (1, D(2026, 1, 5), 2, 2, True, 1),
    ]


def test_weigh_in_gaps_include_the_open_one(spark):
    logged = [(1, D(2026, 1, 1), 180), (1, D(2026, 1, 1), 181), (1, D(2026, 1, 9), 180), (1, D(2026, 1, 18), 180), (2, D(2026, 1, 30), 150), (3, None, 150), (4, D(2026, 5, 1), 1)]
    got = rows(habits.body_weight_gaps(staging.stg_weight_log(weighs(spark, logged)), D(2026, 1, 31)))
    assert got == [(1, D(2026, 1, 10), D(2026, 1, 17), 8, False), (1, D(2026, 1, 19), D(2026, 1, 31), 13, True)]


def test_data_tests_count_broken_rules(spark):
    staged = staging.stg_workout_log(
        sets(
            spark,
            [
                (1, D(2026, 1, 5), "push", "incline chest press", None, 2, None, 6),
                (1, D(2026, 1, 5), "cardio", "row", "both", 3, 10, None),
                (1, D(2026, 1, 5), None, "row", "left", 2, 10, 6),
            ],
        )
    )
    weights = staging.stg_weight_log(weighs(spark, [(1, D(2026, 1, 1), 180), (1, D(2026, 1, 1), 180), (2, D(2026, 1, 1), 180)]))
    got = {r["test_name"]: (r["rows_checked"], r["failures"], r["passed"]) for r in quality.data_tests(staged, weights, marts.fct_workout_session(staged)).collect()}
    assert got == {
        "day_type_known": (3, 1, False),
        "side_known": (3, 1, False),
        "set_number_known": (3, 2, False),
        "weight_not_null": (3, 1, False),
        "reps_not_null": (3, 1, False),
        "date_unique": (3, 2, False),
        "session_unique": (3, 0, True),
    }
    empty = quality.data_tests(staged.limit(0), weights.limit(0), marts.fct_workout_session(staged.limit(0)))
    assert {(r["rows_checked"], r["failures"], r["passed"]) for r in empty.collect()} == {(0, 0, True)} and empty.count() == 7


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_name_links_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choice("abé") for _ in range(rng.randrange(0, 10))) for _ in range(250)}
    given = spark.createDataFrame([(n,) for n in [*names, None]], "n string")
    expected = {(a, b) for a in names for b in names if a.encode() < b.encode() and _distance(a, b) <= 2}
    assert {tuple(r) for r in edit_distance_links(given, "n").collect()} == expected


def test_long_names_have_few_keys(spark):
    long = spark.createDataFrame([("".join(chr(97 + i * i % 23) for i in range(1000)),)], "n string")
    keys = long.select(F.size(own_pieces(F.col("n"), 2)) + F.size(possible_pieces(F.col("n"), 2))).first()[0]
    assert keys < 100
