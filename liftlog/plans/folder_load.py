"""Loading a folder of CSV logs into the two raw tables.

Every file is checked by the rules of uploads.  A file that passes replaces its
athlete's rows in its table, a file with a failing record changes nothing and stops no
other file.  The tables commit one after the other and independently: if one cannot be
written, the other still is, and a stopped load leaves both readable as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.plans.uploads import typed_records
from liftlog.schemas import WEIGH_INS, WORKOUT_LOG_COLUMNS, WORKOUT_SETS
from liftlog.sources.csv_folder import list_files, read_folder
from liftlog.sources.store import TableStore

RAW_TABLES = {"workout_log": ("raw_workout_log", WORKOUT_SETS), "weight_log": ("raw_weight_log", WEIGH_INS)}
OUTCOMES = "folder_outcomes"


def file_outcomes(files: DataFrame, typed: DataFrame) -> DataFrame:
    """For each file its number of records and of failing ones, and whether it loads (a file without records does)."""
    counts = typed.groupBy("athlete_id", "kind").agg(F.count(F.lit(1)).alias("records"), F.count_if("is_bad").alias("bad_records"))
    return files.join(counts, ["athlete_id", "kind"], "left").na.fill(0, ["records", "bad_records"]).withColumn("passes", F.col("bad_records") == 0)


def load_folder(spark: SparkSession, store: TableStore, folder: str) -> DataFrame:
    """Load every log in ``folder`` and return the outcome of each file, failing ones included.

    ``entered_at`` of a loaded row is when its file was last written, so loading the
    same folder again gives the same tables.
    """
    store.write("folder_records", typed_records(read_folder(spark, folder)))
    typed = store.read("folder_records")
    store.write(OUTCOMES, file_outcomes(list_files(spark, folder), typed))
    outcomes = store.read(OUTCOMES)
    errors = []
    for kind, (table, schema) in RAW_TABLES.items():
        passing = outcomes.where(F.col("passes") & (F.col("kind") == kind)).select("athlete_id", "entered_at")
        values = typed.where(F.col("kind") == kind).select("athlete_id", *[F.col(f"t_{c}").alias(c) for c in WORKOUT_LOG_COLUMNS])
        rows = values.join(passing, "athlete_id").select(*[F.col(f.name).cast(f.dataType) for f in schema])
        try:
            if store.exists(table):
                rows = store.read(table).join(passing, "athlete_id", "left_anti").select(*rows.columns).unionByName(rows)
            store.write(table, rows)
        except Exception as error:  # the other table is still loaded; the failure is raised below
            errors.append(error)
    if errors:
        raise errors[0]
    return outcomes


def loaded_rows(store: TableStore) -> DataFrame:
    """All rows of both raw tables with their ``kind``; weigh-ins have NULL in the columns that only workouts have."""
    rows = []
    for kind, (table, schema) in RAW_TABLES.items():
        wide = [F.col(c).cast(WORKOUT_SETS[c].dataType) if c in schema.names else F.lit(None).cast(WORKOUT_SETS[c].dataType) for c in WORKOUT_LOG_COLUMNS]
        rows.append(store.read(table).select(F.lit(kind).alias("kind"), "athlete_id", *[v.alias(c) for v, c in zip(wide, WORKOUT_LOG_COLUMNS, strict=True)]))
    return reduce(DataFrame.unionByName, rows)
