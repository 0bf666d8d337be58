"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage: rows (and numbers given to them while
writing) stay the same when an executor is lost and a later step runs again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from liftlog.sources.store import shared_work_dir


def set_aside(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/liftlog/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)

