"""The versioned table store: atomic replace, failed writes and appends."""

import tempfile

import pytest
from pyspark.sql import functions as F

from liftlog.sources.store import TableStore


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(5))
    boom = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("fail mid-write"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write("t", boom)
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_rewrite_replaces_and_appends_add(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(3))
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3
    store.append("t", spark.range(10, 12), segment="extra")
    store.append("t", spark.range(10, 12), segment="extra")
    assert store.read("t").count() == 5
    store.write("t", spark.range(1))
    assert store.read("t").count() == 1
