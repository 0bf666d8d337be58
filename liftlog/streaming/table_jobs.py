"""Streaming jobs over the raw tables of a data folder: each reads the table's files as a
stream, runs until everything present has been processed, and returns the result.

Files may come in any order.  Output and progress go to a fresh folder under
``spark.checkpoint.dir``; to continue an earlier run when new files arrive, start the
job from ``liftlog.streaming.jobs`` with that run's folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from liftlog.schemas import UPLOADS, WEIGH_INS, WORKOUT_SETS
from liftlog.sources import tables
from liftlog.sources.store import shared_work_dir
from liftlog.streaming import jobs

ALL_AVAILABLE = {"availableNow": True}


def _open(spark: SparkSession, data_dir: str, table: str, schema, name: str) -> tuple[str, DataFrame]:
    """A fresh folder for the run, and the table's files as a stream."""
    run = f"{shared_work_dir(spark)}/liftlog/stream-runs/{name}-{uuid.uuid4().hex}"
    # As a pattern, the path may be one file as well as a folder of files.
    return run, spark.readStream.schema(schema).parquet(tables.table_path(data_dir, table).removesuffix("t") + "[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_dedupe_sets")
    _run(jobs.start_dedupe_sets(src, f"{run}/out", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_files(spark, f"{run}/out")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_late_arrivals")
    _run(jobs.start_late_arrivals(src, f"{run}/out", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_files(spark, f"{run}/out")


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_session_totals")
    _run(jobs.start_session_totals(src, f"{run}/log", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_session_totals(spark, f"{run}/log")


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_daily_volume")
    _run(jobs.start_daily_volume(src, f"{run}/log", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_daily_volume(spark, f"{run}/log")


def stream_active_athletes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_active_athletes_daily")
    _run(jobs.start_active_athletes(src, f"{run}/log", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_active_athletes(spark, f"{run}/log")


def stream_latest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "weigh_ins", WEIGH_INS, "stream_latest_weight")
    _run(jobs.start_latest_weight(src, f"{run}/log", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_latest_weight(spark, f"{run}/log")


def stream_pr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "workout_sets", WORKOUT_SETS, "stream_pr_alerts")
    _run(jobs.start_pr_alerts(src, f"{run}/state", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_pr_alerts(spark, f"{run}/state")


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run, src = _open(spark, data_dir, "uploads", UPLOADS, "stream_upload_ingest")
    _run(jobs.start_upload_ingest(src, f"{run}/state", f"{run}/checkpoint", ALL_AVAILABLE))
    return jobs.read_upload_ingest(spark, f"{run}/state", tables.workout_sets(spark, data_dir))
