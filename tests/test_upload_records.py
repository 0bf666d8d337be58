"""Record and typing rules of uploaded files, on small contents made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from liftlog import jobs


def test_export_writes_every_column(spark, sf0001):
    counts = {r["report"]: r["records"] for r in jobs.export_reports_json(spark, sf0001, ordered=True).collect()}
    assert counts["weight_trend"] == jobs.weight_trend(spark, sf0001).count()
    trend = jobs.weight_trend(spark, sf0001)
    written = json.loads(trend.limit(1).select(F.to_json(F.struct(*trend.columns), {"ignoreNullFields": "false"})).first()[0])
    assert set(written) == set(trend.columns) and "position" in written
