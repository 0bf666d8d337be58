"""What exports write to disk and move between tasks stays small beside their reports."""

import glob
import gzip
import json
import os

from pyspark import StorageLevel
from pyspark.sql import functions as F

from liftlog import jobs
from liftlog.operators.ordering import with_positions
from liftlog.plans import dashboard, marts
from tests.compare import spark_rows


def test_positions_take_one_shuffle_of_the_rows(spark, sf0001):
    """Numbered rows stay in the sorted partitions in which they are kept."""
    kept = []

    def keep(df):
        kept.append(df.persist(StorageLevel.DISK_ONLY))
        return kept[0]

    report = jobs.set_log(spark, sf0001)
    order = [F.desc_nulls_last("date"), F.asc_nulls_last("exercise")]
    rows = with_positions(report, "athlete_id", order, keep).select("athlete_id", "position", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).collect()
    kept[0].unpersist()
    in_place = [(r["athlete_id"], r["position"]) for r in sorted(rows, key=lambda r: r["place"])]
    assert len(rows) == report.count() and in_place == sorted(in_place)


def test_ordered_marts_take_one_shuffle(spark, sf0001):
    staged = jobs.staged_sets(spark, sf0001)
    sessions = marts.fct_workout_session(staged)
    for ordered, mart in ((dashboard.ordered_sessions(staged), sessions), (dashboard.ordered_records(sessions.localCheckpoint()), marts.fct_pr_tracker(sessions))):
        plan = ordered._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning" in plan
        assert spark_rows(ordered, mart.columns) == spark_rows(mart, mart.columns)
