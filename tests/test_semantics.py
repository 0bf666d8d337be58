"""Edge cases of the cleaning, session, PR, weight and report rules on small logs made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from liftlog.plans import analytics, marts, quality, staging
from liftlog.schemas import WEIGH_INS, WORKOUT_SETS

D = dt.date
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def sets(spark, rows):
    """rows: (athlete, date, day_type, exercise, side, set_number, weight, reps)."""
    full = [(*r[:6], None if r[6] is None else Decimal(str(r[6])), r[7], T0) for r in rows]
    return spark.createDataFrame(full, WORKOUT_SETS)


def weighs(spark, rows):
    full = [(a, d, None if w is None else Decimal(str(w)), T0) for a, d, w in rows]
    return spark.createDataFrame(full, WEIGH_INS)


def sessions_of(spark, rows):
    return marts.fct_workout_session(staging.stg_workout_log(sets(spark, rows)))


def test_set_volume_keeps_the_fraction(spark):
    s = staging.stg_workout_log(sets(spark, [(1, D(2026, 2, 1), "pull", "curl", None, 1, 22.5, 6)]))
    assert s.first()["set_volume_lbs"] == Decimal("135.00")


def test_unilateral_and_expected_sets_match_whole_names(spark):
    raw = sets(
        spark,
        [
            (1, D(2026, 2, 1), "pull", "single arm row", "left", 1, 50, 6),
            (1, D(2026, 2, 1), "pull", "single arm preacher curl", "left", 1, 20, 6),
            (1, D(2026, 2, 1), "push", "incline chest press", None, 1, 80, 6),
            (1, D(2026, 2, 1), "push", "incline machine chest press", None, 1, 80, 6),
        ],
    )
    got = {r["exercise"]: (r["is_unilateral"], r["expected_sets"]) for r in staging.stg_workout_log(raw).collect()}
    assert got == {
        "single arm row": (True, 2),
        "single arm preacher curl": (False, 2),
        "incline chest press": (False, 1),
        "incline machine chest press": (False, 2),
    }


def test_rows_missing_keys_are_dropped_and_quarantined(spark):
    raw = sets(
        spark,
        [
            (1, None, "pull", "row", None, 1, 50, 6),
            (1, D(2026, 2, 1), "pull", None, None, None, 50, 6),
            (1, D(2026, 2, 1), "pull", "   ", None, 1, 50, 6),
        ],
    )
    assert staging.stg_workout_log(raw).count() == 1
    reasons = sorted(tuple(r["reasons"]) for r in quality.dropped_sets(raw).collect())
    assert reasons == [("date",), ("exercise", "set_number")]


def test_null_weight_ranks_first_and_is_not_a_pr(spark):
    s = sessions_of(
        spark,
        [
            (1, D(2026, 1, 1), "pull", "row", None, 1, 100, 6),
            (1, D(2026, 1, 2), "pull", "row", None, 1, None, 6),
            (1, D(2026, 1, 3), "pull", "row", None, 1, 90, 6),
        ],
    )
    pr = marts.fct_pr_tracker(s).orderBy("logged_date").collect()
    assert [r["weight_rank"] for r in pr] == [2, 1, 3]
    assert [r["is_weight_pr"] for r in pr] == [True, False, False]
    assert [r["weight_pr_increase_lbs"] for r in pr] == [Decimal("0.00"), None, Decimal("-10.00")]


def test_session_rules_for_reps_and_sets(spark):
    s = sessions_of(
        spark,
        [
            (1, D(2026, 1, 1), "pull", "row", None, 1, 100, 6),
            (1, D(2026, 1, 1), "pull", "row", None, 2, 100, None),
            (1, D(2026, 1, 2), "pull", "row", None, 1, 100, None),
            (1, D(2026, 1, 3), "pull", "row", None, 1, 100, 4),
            (1, D(2026, 1, 3), "pull", "row", None, 2, 100, 6),
            (1, D(2026, 1, 3), "pull", "row", None, 3, 100, 6),
        ],
    )
    got = {r["logged_date"]: r for r in s.collect()}
    assert got[D(2026, 1, 1)]["all_sets_in_rep_range"] is True and got[D(2026, 1, 1)]["sets_completed"] == 2
    assert got[D(2026, 1, 2)]["all_sets_in_rep_range"] is None
    assert got[D(2026, 1, 3)]["all_sets_in_rep_range"] is False
    assert got[D(2026, 1, 3)]["completed_all_sets"] is False


def test_session_mean_is_exact_before_rounding(spark):
    rows = [(1, D(2026, 1, 1), "pull", "row", None, 1, 100, 6)] + [
        (1, D(2026, 1, 1), "pull", "row", None, 1, 0, 6) for _ in range(20000)
    ]
    s = sessions_of(spark, rows).first()
    assert s["avg_weight_lbs"] == Decimal("0.00")


def test_rolling_mean_covers_rows_not_days(spark):
    w = weighs(spark, [(1, D(2026, m, 1), 100 + m) for m in range(1, 9)])
    out = marts.fct_daily_weight(staging.stg_weight_log(w)).orderBy("logged_date").collect()
    assert out[-1]["weight_7day_avg_lbs"] == Decimal("105.00")  # rows 2..8: 102..108
    assert out[0]["weight_change_lbs"] is None and out[1]["weight_change_lbs"] == Decimal("1.00")


def test_rolling_mean_across_chunks_matches_plain_window(spark):
    from liftlog.operators import sequence

    rows = [(a, D(2026, 1, 1) + dt.timedelta(days=i // 3), 150 + (i * 7) % 23) for a in (1, 2) for i in range(50)]
    staged = staging.stg_weight_log(weighs(spark, rows))
    runs = sequence.run_offsets(staged, ["athlete_id"], "logged_date", "weight_lbs")
    small = sequence.expand_runs(runs, halo=6, chunk_rows=8)
    frame = sequence.trailing_frame(["athlete_id"], 7)
    got = {
        (r["athlete_id"], r["position"]): r["s"]
        for r in small.select("athlete_id", "position", "is_halo", F.sum("weight_lbs").over(frame).alias("s"))
        .where(~F.col("is_halo"))
        .collect()
    }
    from pyspark.sql import Window

    w = Window.partitionBy("athlete_id").orderBy("logged_date", "weight_lbs")
    plain = staged.select(
        "athlete_id",
        (F.row_number().over(w) - 1).alias("position"),
        F.sum("weight_lbs").over(w.rowsBetween(-6, 0)).alias("s"),
    )
    want = {(r["athlete_id"], r["position"]): r["s"] for r in plain.collect()}
    assert got == want


def test_urgency_buckets_and_recency(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(d,) for d in (None, 0, 1, 7, 8, 14, 15, -3)], T.StructType([T.StructField("d", T.IntegerType())]))
    from liftlog.functions.text import recency_text, urgency_bucket

    got = [(r["u"], r["r"]) for r in df.select(urgency_bucket(F.col("d")).alias("u"), recency_text(F.col("d")).alias("r")).collect()]
    assert [u for u, _ in got] == ["no_data", "fresh", "fresh", "fresh", "warning", "warning", "stale", "fresh"]
    assert got[0][1] == "no data yet" and got[1][1] == "progressed today!" and got[2][1] == "1 day ago"
    assert got[7][1] == "-3 days ago"


def test_exact_median_even_and_odd(spark):
    from liftlog.operators.valuecounts import exact_median

    w = weighs(spark, [(1, D(2026, 1, i), v) for i, v in enumerate([100, 200, 150, 150], start=1)] + [(2, D(2026, 1, 1), 90)])
    got = {r["athlete_id"]: r["median"] for r in exact_median(staging.stg_weight_log(w), ["athlete_id"], "weight_lbs").collect()}
    assert float(got[1]) == 150.0 and float(got[2]) == 90.0


def test_name_clusters_chain_links(spark):
    raw = sets(
        spark,
        [(1, D(2026, 1, 1), "pull", n, None, 1, 10, 6) for n in ("curl", "curls", "curlss", "bench press", "row")],
    )
    got = {r["exercise"]: (r["cluster"], r["cluster_size"]) for r in analytics.exercise_name_clusters(staging.stg_workout_log(raw)).collect()}
    assert got["curlss"] == ("curl", 3) and got["row"] == ("row", 1) and got["bench press"] == ("bench press", 1)


def test_keyed_run_equals_separate_runs(spark):
    rows = [
        (a, D(2026, 1, d), "pull", "row", None, 1, 100 + d * a, 6)
        for a in (1, 2)
        for d in (1, 3, 2, 5)
    ]
    both = {(r["athlete_id"], r["logged_date"]): r["weight_rank"] for r in marts.fct_pr_tracker(sessions_of(spark, rows)).collect()}
    for a in (1, 2):
        alone = marts.fct_pr_tracker(sessions_of(spark, [r for r in rows if r[0] == a])).collect()
        assert {(r["athlete_id"], r["logged_date"]): r["weight_rank"] for r in alone} == {
            k: v for k, v in both.items() if k[0] == a
        }


@pytest.mark.parametrize("name", ["pr_leaderboard", "strength_percentile"])
def test_ranked_reports_keep_ties(spark, name):
    rows = [(a, D(2026, 1, 1), "push", "bench", None, 1, w, 6) for a, w in [(1, 100), (2, 100), (3, 90), (4, 0)]]
    s = sessions_of(spark, rows)
    if name == "pr_leaderboard":
        got = {r["athlete_id"]: r["place"] for r in analytics.pr_leaderboard(s, top=1).collect()}
        assert got == {1: 1, 2: 1}
    else:
        got = {r["athlete_id"]: r["pct_rank"] for r in analytics.strength_percentile(analytics.current_bests(s)).collect()}
        assert got == {1: 0.5, 2: 0.5, 3: 0.0}
