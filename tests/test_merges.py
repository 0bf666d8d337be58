"""Incremental merges equal full rebuilds and write no more than they must; the refresh is repeatable."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from liftlog import jobs
from liftlog.operators.groups import keep_groups
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import incremental, marts, refresh, staging
from liftlog.plans.marts import SESSION_KEYS
from liftlog.plans.uploads import apply_uploads, typed_records
from liftlog.schemas import RAW_SCHEMAS
from liftlog.sources import buckets, tables
from liftlog.sources.store import TableStore
from tests.compare import spark_rows
from tests.test_semantics import D, sets


def test_session_merge_equals_full_rebuild(spark, sf0001):
    merged = jobs.incremental_session_merge(spark, sf0001)
    full = jobs.sessions(spark, sf0001)
    assert spark_rows(merged, full.columns) == spark_rows(full, full.columns)


def test_pr_merge_equals_full_rebuild(spark, sf0001):
    merged = jobs.incremental_pr_merge(spark, sf0001)
    full = marts.fct_pr_tracker(jobs.sessions(spark, sf0001))
    assert spark_rows(merged, full.columns) == spark_rows(full, full.columns)


def test_refresh_twice_gives_same_tables(spark, sf0001):
    """Counts taken while writing are those of the stored rows, and a second run stores the same rows."""
    results = []
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all(spark, sf0001).collect()}
        store = TableStore.for_data(spark, sf0001, area="refresh")
        relations = {n: spark.table(n) if n.startswith("stg_") else store.read(n) for n in counts}
        results.append({n: spark_rows(df, df.columns) for n, df in relations.items()})
        assert counts == {n: sum(rows.values()) for n, rows in results[-1].items()} and len(counts) == 7
    assert results[0] == results[1]
    raw, _ = apply_uploads(tables.workout_sets(spark, sf0001), tables.uploads(spark, sf0001), "workout_log")
    assert results[0]["raw_workout_log"] == spark_rows(raw, raw.columns)
    history = marts.fct_pr_tracker(marts.fct_workout_session(staging.stg_workout_log(raw)))
    assert results[0]["fct_pr_tracker"] == spark_rows(history, history.columns)


def test_refresh_of_empty_tables(spark, tmp_path):
    empty = [spark.createDataFrame([], RAW_SCHEMAS[n]) for n in ("workout_sets", "weigh_ins", "uploads")]
    counts = refresh.refresh_all(spark, TableStore(spark, str(tmp_path)), *empty).collect()
    assert len(counts) == 7 and not any(r["row_count"] for r in counts)


def test_export_counts_match_reports(spark, sf0001):
    counts = {r["report"]: r["records"] for r in jobs.export_reports_json(spark, sf0001).collect()}
    assert counts["session_report"] == jobs.session_report(spark, sf0001).count()
    assert counts["summary_stats"] == jobs.summary_stats(spark, sf0001).count()


@pytest.fixture
def few_series(spark, sf0001, tmp_path):
    """All staged sets, those of three athletes' left side as the newer ones, and a store."""
    staged = jobs.staged_sets(spark, sf0001)
    some = [r[0] for r in staged.where("side = 'left'").select("athlete_id").distinct().orderBy("athlete_id").limit(3).collect()]
    newer = F.col("athlete_id").isin(some) & F.coalesce(F.col("side") == "left", F.lit(False)) & (F.col("logged_date") > "2025-09-01")
    return staged, staged.where(~newer), staged.where(newer), TableStore(spark, str(tmp_path / "store")), str(tmp_path / "table")


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/bucket=*/*.parquet")}


def test_session_merge_leaves_other_buckets_and_repeats_nothing(spark, few_series):
    staged, before, newer, store, path = few_series
    buckets.write_buckets(marts.fct_workout_session(before), path, SERIES_KEYS)
    old = _files(path)
    written = incremental.merge_sessions(store, path, staged, newer)
    new = _files(path)
    changed = {int(f.split("bucket=")[1].split("/")[0]) for f in old.keys() ^ new.keys()}
    assert changed == set(written) and 0 < len(written) < buckets.BUCKETS / 4
    assert all(new[f] == old[f] for f in old.keys() & new.keys())
    full = marts.fct_workout_session(staged)
    assert spark_rows(buckets.read_buckets(spark, path), full.columns) == spark_rows(full, full.columns)
    assert incremental.merge_sessions(store, path, staged, newer) == [] and _files(path) == new


def test_sessions_older_than_most_new_rows_are_not_shuffled(spark, tmp_path):
    old = [(a, D(2025, 6, 2), "push", "press", None, 1, 100, 6) for a in range(300)]
    new = [(a, D(2026, 1, 5), "push", "press", None, 1, 110, 6) for a in range(3000)] + [(7, D(2025, 6, 2), "push", "press", None, 2, 120, 5)]
    staged, before, newer = (staging.stg_workout_log(sets(spark, rows)) for rows in (old + new, old, new))
    store, path = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "table")
    buckets.write_buckets(marts.fct_workout_session(before), path, SERIES_KEYS)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "5000")  # too little for all touched sessions
    try:
        parts = incremental.touched_sessions(store, newer)
        plans = [keep_groups(buckets.read_buckets(spark, path).where(here), groups, SESSION_KEYS)._jdf.queryExecution().toString() for here, groups in parts]
        assert ["BroadcastHashJoin" in p for p in plans] == [True, False] and "hashpartitioning" not in plans[0]
        assert len(incremental.merge_sessions(store, path, staged, newer)) > 1
    finally:
        spark.conf.set(limit, usual)
    full = marts.fct_workout_session(staged)
    assert spark_rows(buckets.read_buckets(spark, path), full.columns) == spark_rows(full, full.columns)
    assert incremental.merge_sessions(store, path, staged, newer) == [] == incremental.merge_sessions(store, path, staged, newer.limit(0))


def test_pr_merge_leaves_other_buckets_and_a_stopped_merge_leaves_all(spark, few_series):
    staged, before, newer, store, path = few_series
    buckets.write_buckets(marts.fct_pr_tracker(marts.fct_workout_session(before)), path, SERIES_KEYS)
    old = _files(path)
    touched = newer.select(*SERIES_KEYS).distinct()
    fresh = marts.fct_pr_tracker(marts.fct_workout_session(staged))
    # Made to fail once the first rows are written.
    broken = fresh.withColumn("total_reps", F.when(F.rand(1) < 0.5, F.raise_error(F.lit("stopped"))).otherwise(F.col("total_reps")))
    with pytest.raises(Exception, match="stopped"):
        buckets.write_buckets(broken, path, SERIES_KEYS)
    assert _files(path) == old
    written = incremental.merge_pr_tracker(store, path, marts.fct_workout_session(staged), newer)
    assert 0 < len(written) <= touched.count()
    assert len(_files(path).keys() & old.keys()) > len(old) / 2
    assert spark_rows(buckets.read_buckets(spark, path), fresh.columns) == spark_rows(fresh, fresh.columns)
    assert incremental.merge_pr_tracker(store, path, marts.fct_workout_session(staged), newer) == []
