"""Streaming jobs give the same rows as their batch counterparts, in any arrival order and across a restart."""

import datetime as dt
import glob
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from liftlog import jobs
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import marts, staging
from liftlog.plans.uploads import apply_uploads
from liftlog.schemas import UPLOADS, WEIGH_INS, WORKOUT_SETS
from liftlog.sources import buckets, tables
from liftlog.streaming import jobs as stream_jobs
from liftlog.streaming import table_jobs
from tests.compare import spark_rows


def test_session_totals_equal_the_batch_mart(spark, sf0001):
    batch = jobs.sessions(spark, sf0001)
    stream = table_jobs.stream_session_totals(spark, sf0001)
    assert spark_rows(stream, batch.columns) == spark_rows(batch, batch.columns)


def test_dedupe_keeps_out_of_order_rows_across_a_restart(spark, sf0001, tmp_path):
    raw = tables.workout_sets(spark, sf0001)
    middle = raw.agg(F.percentile(F.unix_micros("entered_at"), 0.5)).first()[0]
    early = F.unix_micros("entered_at") <= middle
    feed, out, progress = (str(tmp_path / n) for n in ("feed", "out", "progress"))

    def deliver(rows, name):
        rows.write.parquet(os.path.join(feed, name))
        source = spark.readStream.schema(WORKOUT_SETS).option("recursiveFileLookup", "true").parquet(feed)
        stream_jobs.start_dedupe_sets(source, out, progress, {"availableNow": True}).awaitTermination()

    # The newer half arrives first; the second delivery repeats it in full.
    deliver(raw.where(~early), "a")
    deliver(raw, "b")
    assert spark_rows(stream_jobs.read_files(spark, out), raw.columns) == spark_rows(raw.distinct(), raw.columns)


def _alerts(history):
    return history.where(F.col("is_weight_pr") & F.col("prev_best_weight_lbs").isNotNull()).select(*stream_jobs.ALERT_COLUMNS)


STREAMS = {
    "daily_volume": ("start_daily_volume", "read_daily_volume"),
    "active_athletes": ("start_active_athletes", "read_active_athletes"),
    "latest_weight": ("start_latest_weight", "read_latest_weight"),
    "pr_alerts": ("start_pr_alerts", "read_pr_alerts"),
    "late_arrivals": ("start_late_arrivals", "read_files"),
}


def _batch_result(name, sets, weigh_ins):
    """The same answer from all rows at once."""
    if name == "latest_weight":
        weights = weigh_ins.where("date is not null and weight_lbs is not null")
        last = weights.groupBy("athlete_id").agg(F.max("date").alias("latest_date"), F.count("*").alias("weigh_ins"))
        on_last = weights.join(last, "athlete_id").where("date = latest_date")
        return on_last.groupBy("athlete_id", "latest_date", "weigh_ins").agg(F.max("weight_lbs").alias("latest_lbs"))
    staged = staging.stg_workout_log(sets)
    if name == "daily_volume":
        volume = F.sum(F.col("weight_lbs") * F.col("reps"))
        return staged.groupBy("athlete_id", "logged_date").agg(F.count("*").alias("sets"), F.sum("reps").alias("total_reps"), volume.alias("volume_lbs"))
    if name == "active_athletes":
        return staged.groupBy("logged_date").agg(F.count_distinct("athlete_id").alias("athletes"), F.count("*").alias("sets"))
    if name == "late_arrivals":
        lag = F.datediff(F.to_date("entered_at"), "date")
        return sets.where(lag >= 2).select("athlete_id", "date", "exercise", "entered_at", lag.alias("lag_days"))
    return _alerts(marts.fct_pr_tracker(marts.fct_workout_session(staged)))


@pytest.mark.parametrize("name", STREAMS)
def test_streams_equal_batch_results_after_each_restart(spark, sf0001, tmp_path, name):
    """Newer rows come first, so the second delivery changes (and withdraws) what the first one gave."""
    start, read = (getattr(stream_jobs, f) for f in STREAMS[name])
    table, schema = ("weigh_ins", WEIGH_INS) if name == "latest_weight" else ("workout_sets", WORKOUT_SETS)
    some = F.col("athlete_id") % 4 == 0
    rows = tables.read_raw(spark, sf0001, table).where(some)
    late = F.coalesce(F.col("date") > "2025-10-01", F.lit(True))
    feed, out, progress = (str(tmp_path / n) for n in ("feed", "out", "progress"))
    results = []
    for part, arrived in ((rows.where(late), rows.where(late)), (rows.where(~late), rows)):
        part.write.mode("append").parquet(feed)
        source = spark.readStream.schema(schema).parquet(feed)
        start(source, out, progress, {"availableNow": True}).awaitTermination()
        found = read(spark, out)
        results.append(spark_rows(found, found.columns))
        assert results[-1] == spark_rows(_batch_result(name, arrived, arrived), found.columns)
    if name == "pr_alerts":
        assert results[0] - results[1], "older sessions should withdraw some alerts"


def test_pr_alerts_read_only_the_touched_buckets_of_earlier_sessions(spark, tmp_path):
    feed, out, progress = (str(tmp_path / n) for n in ("feed", "out", "progress"))

    def deliver(sets):
        rows = [(a, dt.date(2026, 1, day), "pull", "row", None, 1, Decimal(w), 6, dt.datetime(2026, 2, 1)) for a, day, w in sets]
        spark.createDataFrame(rows, WORKOUT_SETS).write.mode("append").parquet(feed)
        source = spark.readStream.schema(WORKOUT_SETS).parquet(feed)
        stream_jobs.start_pr_alerts(source, out, progress, {"availableNow": True}).awaitTermination()
        return {(r["athlete_id"], r["logged_date"].day, int(r["weight_pr_increase_lbs"])) for r in stream_jobs.read_pr_alerts(spark, out).collect()}

    assert deliver([(1, 5, 100), (1, 9, 110), (2, 5, 50), (2, 9, 70)]) == {(1, 9, 10), (2, 9, 20)}
    row = spark.createDataFrame([(2, "row", None)], "athlete_id long, exercise string, side string")
    other = row.select(buckets.bucket_of(SERIES_KEYS)).first()[0]
    files = glob.glob(f"{out}/sessions/batch_id=0/bucket={other}/*.parquet")
    assert files
    for f in files:  # Made unreadable for the test.
        Path(f).write_bytes(b"not a table")
        Path(f).with_name(f".{Path(f).name}.crc").unlink(missing_ok=True)
    assert deliver([(1, 7, 120)]) == {(1, 7, 20), (2, 9, 20)}


def test_upload_ingest_equals_the_batch_load(spark, sf0001, tmp_path):
    uploads, raw = tables.uploads(spark, sf0001), tables.workout_sets(spark, sf0001)
    feed, out, progress = (str(tmp_path / n) for n in ("feed", "out", "progress"))
    for part in (uploads.where("upload_id % 2 = 0"), uploads):
        part.write.mode("append").parquet(feed)
        source = spark.readStream.schema(UPLOADS).parquet(feed)
        stream_jobs.start_upload_ingest(source, out, progress, {"availableNow": True}).awaitTermination()
    expected, _ = apply_uploads(raw, uploads, "workout_log")
    assert spark_rows(stream_jobs.read_upload_ingest(spark, out, raw), raw.columns) == spark_rows(expected, raw.columns)
