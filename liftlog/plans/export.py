"""Export report results as JSON folders for serving to the dashboard."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sources.json_export import write_json_records


# Order in which the dashboard expects an athlete's rows of each report; a leading minus stands for descending.
SERVING_ORDER = {
    "weight_trend": ("position",),
    "session_report": ("date", "exercise", "side", "day_type"),
    "progress_report": ("day_type", "-days_since_progress", "exercise", "side"),
    "set_log": ("-date", "exercise", "side", "set_number", "day_type"),
}


def order_columns(name: str) -> list[Column]:
    """Sort columns of a report in serving order; NULLs come last."""
    return [F.desc_nulls_last(k[1:]) if k.startswith("-") else F.asc_nulls_last(k) for k in SERVING_ORDER.get(name, ())]


def in_serving_order(name: str, report: DataFrame) -> DataFrame:
    """Rows of a report by athlete, each athlete's in serving order."""
    return report.orderBy("athlete_id", *order_columns(name))


def export_reports(spark: SparkSession, root: str, reports: dict) -> DataFrame:
    """Write each report to ``root/<run>/<name>`` and return ``report, records`` read back from the files."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    counts = []
    for name, df in reports.items():
        path = f"{root}/{run}/{name}"
        write_json_records(df, path)
        counts.append(spark.read.text(path).groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("records")))
    return reduce(DataFrame.unionByName, counts)
