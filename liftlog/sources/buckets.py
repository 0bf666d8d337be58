"""Parquet tables in hash buckets, of which a merge writes only those that change.

A bucket is a partition folder.  Spark's dynamic partition overwrite writes new buckets
beside the table and puts them in place when all are complete: a run that fails before
leaves the table as it was, and the files of other buckets are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators.groups import Parts, keep_parts, replace_parts

BUCKETS = 256


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Write ``df`` to the buckets of its ``keys``, replacing those buckets and no others."""
    # A rebalanced bucket may have several files, so a large one is no single task's work.
    placed = df.withColumn("bucket", bucket_of(keys, buckets)).hint("rebalance", "bucket")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def merge_groups(
    spark: SparkSession, path: str, fresh: DataFrame, touched: Parts, group_keys: Sequence[str], keys: Sequence[str], buckets: int = BUCKETS
) -> list[int]:
    """Replace the ``touched`` groups of the table at ``path`` by the rows of ``fresh``; returns the buckets written.

    ``keys``, part of the ``group_keys``, place a group in its bucket.  Groups whose
    rows are already as they should be do not count, so merging twice writes nothing
    the second time.  ``fresh`` is read several times and should be a stored table.
    """
    place = bucket_of(keys, buckets)
    places = sorted({r["bucket"] for _, groups in touched for r in groups.select(place).distinct().collect()})
    stored = spark.read.parquet(path).where(F.col("bucket").isin(places)).drop("bucket")
    columns = stored.columns
    rows = F.xxhash64(*columns).cast("decimal(38,0)")
    new = fresh.select(place, F.lit(1).alias("sign"), rows.alias("rows"))
    # Hashed before the join, which then moves no more than keys and hashes.
    old = keep_parts(stored.select(*group_keys, (-rows).alias("rows")), touched, group_keys).select(place, F.lit(-1).alias("sign"), "rows")
    balance = new.unionByName(old).groupBy("bucket").agg(F.sum("sign").alias("sign"), F.sum("rows").alias("rows"))
    changed = sorted(r["bucket"] for r in balance.where((F.col("sign") != 0) | (F.col("rows") != 0)).collect())
    if changed:
        table = spark.read.parquet(path).where(F.col("bucket").isin(changed)).select(*columns)
        write_buckets(replace_parts(table, fresh.where(place.isin(changed)), touched, group_keys), path, keys, buckets)
    return changed
