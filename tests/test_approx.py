"""Approximate jobs stay within their stated error against exact brute-force answers."""

from pyspark.sql import functions as F

from liftlog import jobs
from liftlog.plans import analytics


def test_distinct_athlete_estimates_within_five_percent(spark, sf001):
    staged = jobs.staged_sets(spark, sf001)
    est = {r["exercise"]: (r["athletes_est"], r["sets"]) for r in analytics.approx_athletes_by_exercise(staged).collect()}
    exact = {
        r["exercise"]: (r["a"], r["n"])
        for r in staged.groupBy("exercise")
        .agg(F.count_distinct("athlete_id").alias("a"), F.count("*").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for k, (a, n) in exact.items():
        assert abs(est[k][0] - a) <= 0.05 * a and est[k][1] == n


def test_weekly_active_estimates_within_five_percent(spark, sf001):
    staged = jobs.staged_sets(spark, sf001)
    est = {r["week_start"]: r["athletes_est"] for r in analytics.approx_weekly_active_athletes(staged).collect()}
    from liftlog.functions.dates import week_start

    exact = {
        r["w"]: r["a"]
        for r in staged.select(week_start(F.col("logged_date")).alias("w"), "athlete_id").distinct().groupBy("w").agg(F.count("*").alias("a")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_one_percent_rank(spark, sf001):
    sessions = jobs.sessions(spark, sf001)
    got = {r["exercise"]: r for r in analytics.approx_weight_quantiles(sessions).collect()}
    weights = {}
    for r in sessions.where("max_weight_lbs is not null").select("exercise", "max_weight_lbs").collect():
        weights.setdefault(r["exercise"], []).append(float(r["max_weight_lbs"]))
    assert got.keys() == weights.keys()
    for ex, ws in weights.items():
        n = len(ws)
        assert got[ex]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[ex][col]
            at_most = sum(1 for w in ws if w <= v) / n
            below = sum(1 for w in ws if w < v) / n
            assert at_most >= q - 0.01 and below <= q + 0.01, (ex, q, v)
