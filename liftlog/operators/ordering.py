"""Ordered tables and row numbers for keys of any size.

A window numbers all rows of a key in one task.  Here Spark cuts the sorted table into
ranges of the key *and* its order columns, so a key with very many rows spreads over
several tasks; each range numbers its own rows, and the ranges before it say where to start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_ranges(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Rows sorted by ``key`` and ``order``, within partitions that follow each other in that order."""
    return df.repartitionByRange(F.asc(key), *order).sortWithinPartitions(F.asc(key), *order)


def _number_within(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the rows of each key in a sorted partition, from 1."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            rows = np.arange(len(keys))
            starts = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], rows, 0))
            numbers = rows - starts + 1
            if keys[0] == last:
                numbers[starts == 0] += count
            last, count = keys[-1], numbers[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "_number"])

    return number


def with_positions(df: DataFrame, key: str, order: Sequence[Column], save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``position``, counted from 1 within each ``key`` in the given order; rows equal in it are interchangeable.

    ``key`` is a number and never NULL.  ``save`` keeps a DataFrame, stored or cached, which
    fixes the ranges.  The result has the partitions of what it returns, so rows that are
    cached stay sorted by ``key`` and ``position``.
    """
    ranges = in_ranges(df, key, order).withColumn("_range", F.spark_partition_id())
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in ranges.schema], T.StructField("_number", T.LongType())])
    numbered = save(ranges.mapInArrow(_number_within(key), schema))
    # Only keys that go on from one range to the next need a shift: two for each range at most.
    ends = numbered.groupBy("_range").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    ends = ends.select(F.explode(F.array_distinct(F.array("_low", "_high"))).alias(key), "_range")
    counts = numbered.join(F.broadcast(ends), [key, "_range"]).groupBy(key, "_range").agg(F.max("_number").alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(key, "_range", F.sum("_rows").over(earlier).alias("_shift")).where(F.col("_shift").isNotNull())
    placed = numbered.join(F.broadcast(shifts), [key, "_range"], "left")
    return placed.withColumn("position", F.col("_number") + F.coalesce("_shift", F.lit(0))).drop("_range", "_number", "_shift")
