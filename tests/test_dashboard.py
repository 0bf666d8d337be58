"""Served records and stored marts keep their order, whatever an athlete's share of the rows."""

import glob
import gzip
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from liftlog import jobs
from liftlog.operators.ordering import with_positions
from liftlog.plans.dashboard import ordered_mart
from liftlog.sources.store import TableStore


def test_positions_of_a_key_that_spans_ranges(spark, tmp_path):
    rows = [(1, i * 37 % 1000, None if i % 50 == 0 else "x") for i in range(1000)] + [(k, 1, "y") for k in range(2, 40)]
    df = spark.createDataFrame(rows, "athlete_id long, a int, b string").repartition(5)
    ranges = []

    def save(stored):
        stored.write.parquet(str(tmp_path / "t"))
        back = spark.read.parquet(str(tmp_path / "t"))
        ranges.extend(back.where("athlete_id = 1").select("_range").distinct().collect())
        return back

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_positions(df, "athlete_id", [F.asc_nulls_last("b"), F.desc("a")], save).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) > 3
    hot = sorted((r for r in found if r["athlete_id"] == 1), key=lambda r: r["position"])
    assert [r["position"] for r in hot] == list(range(1, 1001))
    assert [(r["a"], r["b"]) for r in hot] == sorted([(a, b) for k, a, b in rows if k == 1], key=lambda r: (r[1] is None, -r[0]))
    assert all(r["position"] == 1 for r in found if r["athlete_id"] != 1)


def _last(value):
    return (value is None, value)


SERVED = {
    "weight": lambda r: r["position"],
    "sessions": lambda r: (_last(r["date"]), _last(r["exercise"]), _last(r["side"]), _last(r["day_type"])),
    "progress": lambda r: (_last(r["day_type"]), r["days_since_progress"] is None, -(r["days_since_progress"] or 0), _last(r["exercise"]), _last(r["side"])),
    "log": lambda r: (-int(r["date"].replace("-", "")), _last(r["exercise"]), _last(r["side"]), _last(r["set_number"]), _last(r["day_type"])),
}


@pytest.fixture(scope="module")
def published(spark, sf0001):
    return jobs.publish_dashboard(spark, sf0001).collect()


@pytest.mark.parametrize("endpoint", SERVED)
def test_json_files_hold_records_in_serving_order(spark, sf0001, published, endpoint):
    root = TableStore.for_data(spark, sf0001, area="dashboard").root.removeprefix("file://")
    (folder,) = glob.glob(f"{root}/dashboard-*/{endpoint}")
    by_athlete = defaultdict(list)
    for part in sorted(glob.glob(f"{folder}/part-*")):
        for line in gzip.open(part, "rt", encoding="utf-8"):
            record = json.loads(line)
            by_athlete[record["athlete_id"]].append(record)
    assert sum(map(len, by_athlete.values())) == sum(r["endpoint"] == endpoint for r in published) > 0
    for records in by_athlete.values():
        assert [r["position"] for r in records] == list(range(1, len(records) + 1))
        keys = [SERVED[endpoint](r) for r in records]
        assert keys == sorted(keys)


def test_marts_are_stored_in_ranges_of_athletes(spark, sf0001, tmp_path):
    mart = ordered_mart("fct_workout_session", jobs.sessions(spark, sf0001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mart.write.parquet(str(tmp_path / "mart"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(str(tmp_path / "mart" / "part-*")))
    ends, keys = [], []
    for path in files:
        rows = spark.read.parquet(path).select("athlete_id", "logged_date", "exercise", "side").collect()
        keys += [(r[0], r[1], r[2], r[3] is not None, r[3]) for r in rows]
        ends.append((rows[0][0], rows[-1][0]))
    assert len(files) > 4 and keys == sorted(keys)
    athlete = keys[len(keys) // 2][0]
    # Parquet's smallest and largest athlete of a file let a filter skip it.
    assert sum(low <= athlete <= high for low, high in ends) < len(files) / 2
