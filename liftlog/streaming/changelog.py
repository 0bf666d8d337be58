"""A per-micro-batch changelog: idempotent writes, current rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_all(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every batch's rows with their ``batch_id`` (empty with ``schema`` if nothing was written)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # no batch folder yet
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema)
        raise


def current(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key (NULL keys are values); drops ``batch_id``."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def latest_groups(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows written by the latest batch that touched each key (for tables where a batch rewrites whole groups)."""
    last = log.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    cond = None
    for k in keys:
        term = log[k].eqNullSafe(last[k])
        cond = term if cond is None else cond & term
    cond = cond & (log["batch_id"] == last["_last"])
    return log.join(last, cond, "left_semi").drop("batch_id")
