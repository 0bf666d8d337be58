"""The dashboard's responses, with every athlete's records in the order in which they are served."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators.ordering import in_ranges, with_positions
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import marts
from liftlog.plans.export import order_columns
from liftlog.sources.json_export import write_json_records
from liftlog.sources.store import TableStore

# Stored marts by athlete; bilateral work (NULL side) stands before left and right.
MART_ORDER = {
    "fct_workout_session": ("logged_date", "exercise", "side", "day_type"),
    "fct_pr_tracker": ("exercise", "side", "logged_date"),
}
# Endpoint and the report it serves.
ENDPOINTS = {"weight": "weight_trend", "sessions": "session_report", "progress": "progress_report", "log": "set_log"}


def _order(name: str) -> list[Column]:
    return [F.asc_nulls_first(c) for c in MART_ORDER[name]]


def ordered_mart(name: str, mart: DataFrame) -> DataFrame:
    """A mart sorted for reading one athlete: files hold ranges of athletes, so a filter on one skips most of them."""
    return in_ranges(mart, "athlete_id", _order(name))


def ordered_sessions(staged: DataFrame) -> DataFrame:
    """The session mart in reading order.  The sets are dealt to ranges of sessions, which then stay where they are."""
    dealt = staged.repartitionByRange(F.asc("athlete_id"), *_order("fct_workout_session"))
    return marts.fct_workout_session(dealt).sortWithinPartitions(F.asc("athlete_id"), *_order("fct_workout_session"))


def ordered_records(sessions: DataFrame) -> DataFrame:
    """The PR tracker in reading order.  Ranges hold whole series, so their windows need no further shuffle."""
    dealt = sessions.repartitionByRange(*[F.asc_nulls_first(c) for c in SERIES_KEYS])
    return marts.fct_pr_tracker(dealt).sortWithinPartitions(F.asc("athlete_id"), *_order("fct_pr_tracker"))


def publish(spark: SparkSession, store: TableStore, reports: dict[str, DataFrame]) -> DataFrame:
    """Write each endpoint's records as JSON, sorted by athlete and position, and return where each record stands.

    ``reports`` holds the reports named in ``ENDPOINTS``.  The files of a folder follow
    each other by name.  Returns ``athlete_id, endpoint, position`` and the record's
    ``date, day_type, exercise, side, set_number`` (NULL where it has none).
    """
    run = f"{store.root}/dashboard-{uuid.uuid4().hex}"
    served = []
    for endpoint, report in ENDPOINTS.items():
        rows = reports[report]
        kept = []
        if "position" in rows.columns:
            rows = in_ranges(rows, "athlete_id", [F.asc("position")])
        else:

            def keep(df: DataFrame, kept: list = kept) -> DataFrame:
                kept.append(df.persist(StorageLevel.DISK_ONLY))
                return kept[0]

            # Sorted once: the rows are written from the ranges in which they were numbered.
            rows = with_positions(rows, "athlete_id", order_columns(report), keep)
        write_json_records(rows, f"{run}/{endpoint}")
        for df in kept:
            df.unpersist()
        written = spark.read.schema(rows.schema).json(f"{run}/{endpoint}")
        date = "last_progress_date" if endpoint == "progress" else "date"
        columns = {"day_type": "string", "exercise": "string", "side": "string", "set_number": "int"}
        shown = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        served.append(written.select("athlete_id", F.lit(endpoint).alias("endpoint"), F.col("position").cast("long").alias("position"), F.col(date).alias("date"), *shown))
    return reduce(DataFrame.unionByName, served)
