"""Analytics and report jobs on small logs made up for these tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from liftlog.plans import analytics, marts, staging
from tests.test_semantics import sessions_of, sets, weighs

D = dt.date


def rows_of(df, *columns):
    found = [tuple(r[c] for c in columns or df.columns) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_weeks_start_on_monday_and_keep_unknown_day_types(spark):
    sessions = sessions_of(
        spark,
        [
            (1, D(2026, 1, 5), "pull", "row", None, 1, 100, 6),
            (1, D(2026, 1, 5), "pull", "row", None, 2, 100, 6),
            (1, D(2026, 1, 11), "pull", "row", None, 1, 110, 5),
            (1, D(2026, 1, 12), None, "row", None, 1, None, 6),
        ],
    )
    assert rows_of(analytics.weekly_volume(sessions), "athlete_id", "week_start", "day_type", "sessions", "sets", "total_reps", "volume_lbs") == {
        (1, D(2026, 1, 5), "pull", 2, 3, 17, Decimal("1750.00")),
        (1, D(2026, 1, 12), None, 1, 1, 6, None),
    }


def test_first_sessions_are_no_monthly_records(spark):
    sessions = sessions_of(
        spark,
        [
            (1, D(2026, 1, 5), "pull", "row", None, 1, 100, 6),
            (1, D(2026, 1, 5), "pull", "curl", None, 1, 20, 10),
            (1, D(2026, 1, 20), "pull", "row", None, 1, 110, 1),
            (1, D(2026, 2, 2), "pull", "row", None, 1, 105, 2),
        ],
    )
    got = rows_of(analytics.monthly_summary(marts.pr_history(sessions)), "month_start", "training_days", "sessions", "volume_lbs", "weight_prs")
    assert got == {(D(2026, 1, 1), 2, 3, Decimal("910.00"), 1), (D(2026, 2, 1), 1, 1, Decimal("210.00"), 0)}


def test_sides_are_compared_across_day_types(spark):
    lift = "single arm row"
    sessions = sessions_of(
        spark,
        [
            (1, D(2026, 1, 1), "pull", lift, "left", 1, 50, 6),
            (1, D(2026, 1, 1), "push", lift, "right", 1, 40, 6),
            (1, D(2026, 1, 2), "pull", lift, "left", 1, 40, 6),
            (1, D(2026, 1, 2), "pull", lift, "right", 1, 40, 9),
            (1, D(2026, 1, 3), "pull", lift, "left", 1, None, 6),
            (1, D(2026, 1, 3), "pull", lift, "right", 1, 40, 6),
            (1, D(2026, 1, 4), "pull", lift, "left", 1, 60, 6),
        ],
    )
    assert rows_of(analytics.side_imbalance(sessions), "logged_date", "left_max_lbs", "right_max_lbs", "diff_lbs", "weaker_side") == {
        (D(2026, 1, 1), 50, 40, 10, "right"),
        (D(2026, 1, 2), 40, 40, 0, "even"),
        (D(2026, 1, 3), None, 40, None, None),
    }


def test_sessions_of_unknown_reps_count_apart(spark):
    sessions = sessions_of(
        spark,
        [
            (1, D(2026, 1, 1), "pull", "row", None, 1, 100, 5),
            (1, D(2026, 1, 1), "pull", "row", None, 2, 100, 8),
            (1, D(2026, 1, 2), "pull", "row", None, 1, 100, 9),
            (1, D(2026, 1, 3), "pull", "row", None, 1, 100, None),
        ],
    )
    columns = ("sessions", "in_range_sessions", "out_of_range_sessions", "unknown_range_sessions", "completed_sessions")
    assert rows_of(analytics.compliance_by_exercise(sessions), *columns) == {(3, 1, 1, 1, 1)}


def test_a_gap_of_more_than_a_week_starts_a_block(spark):
    days = [D(2026, 1, 1), D(2026, 1, 8), D(2026, 1, 16), D(2026, 1, 16)]
    staged = staging.stg_workout_log(sets(spark, [(1, d, "pull", "row", None, 1, 100, 6) for d in days]))
    assert rows_of(analytics.training_blocks(staged), "block_no", "block_start", "block_end", "training_days", "sets") == {
        (1, D(2026, 1, 1), D(2026, 1, 8), 2, 2),
        (2, D(2026, 1, 16), D(2026, 1, 16), 1, 2),
    }


def test_weight_changes_look_back_to_the_latest_reading(spark):
    readings = [
        (1, D(2026, 4, 2), 200),
        (1, D(2026, 6, 1), 190),
        (1, D(2026, 6, 1), 191),
        (1, D(2026, 7, 1), 185),
        (1, D(2026, 7, 2), 100),
        (2, D(2026, 7, 1), 150),
        (3, D(2026, 7, 2), 150),
    ]
    staged = staging.stg_weight_log(weighs(spark, readings))
    got = rows_of(analytics.weight_change_windows(staged, D(2026, 7, 1)), "athlete_id", "latest_date", "latest_lbs", "change_7", "change_30", "change_90")
    assert got == {(1, D(2026, 7, 1), 185, -6, -6, -15), (2, D(2026, 7, 1), 150, None, None, None)}


def test_percentiles_count_strictly_weaker_peers(spark):
    bests = [(1, "row", 100), (2, "row", 100), (3, "row", 120), (4, "row", 0), (1, "curl", 20)]
    sessions = sessions_of(spark, [(a, D(2026, 1, 1), "pull", e, None, 1, w, 6) for a, e, w in bests])
    got = rows_of(analytics.strength_percentile(analytics.current_bests(sessions)), "athlete_id", "exercise", "peers", "pct_rank")
    assert got == {(1, "row", 3, 0.0), (2, "row", 3, 0.0), (3, "row", 3, 1.0), (1, "curl", 1, 0.0)}
