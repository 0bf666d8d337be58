"""CSV upload parsing, typing rules, checks and loads on small uploads made up for these tests (some deliberately malformed)."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from liftlog.plans import uploads as up
from liftlog.schemas import UPLOADS, WORKOUT_SETS

AT = dt.datetime(2026, 2, 1, 9, 0, 0)


def upload_df(spark, items):
    """items: (upload_id, athlete_id, kind, content, uploaded_at)."""
    return spark.createDataFrame([(u, a, k, f"{k}.csv", t or AT, c) for u, a, k, c, t in items], UPLOADS)


def test_header_only_upload_passes_with_no_records(spark):
    ups = upload_df(spark, [(4, 1, "workout_log", "date,day_type,exercise,side,set_number,weight_lbs,reps\n", None)])
    c = up.upload_checks(ups).first()
    assert (c["records"], c["bad_records"], c["first_bad_record"], c["passes"]) == (0, 0, None, True)
