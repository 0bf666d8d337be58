"""Readers for the three raw tables kept as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table and bind it to its declared column names and types.

    Columns are selected by name, so extra columns in the files are ignored
    and the scan reads only what later steps use (column pruning reaches the
    Parquet reader).
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def workout_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "workout_sets")


def weigh_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weigh_ins")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "uploads")
