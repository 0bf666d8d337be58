"""The full refresh: load uploads, then rebuild staging and marts.

Uploads are parsed and typed once and stored with their outcomes.  The
workout chain and the body-weight chain then commit independently: each
writes its raw table, then its marts, and a failure in one leaves the other
chain's results in place.  Every table is written as a new version in the
store, so a failed or stopped run keeps the previous tables readable and a
re-run ends with the same rows and no duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from liftlog.plans import marts, staging
from liftlog.plans.uploads import apply_uploads, store_parsed
from liftlog.sources.store import TableStore


class RowCounts:
    """Numbers of rows, taken while the tables are written."""

    def __init__(self) -> None:
        self._observed: dict[str, tuple[Observation, str]] = {}

    def watch(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Count, under each name, the rows of ``df`` that meet its condition."""
        seen = Observation()
        self._observed |= {name: (seen, name) for name in conditions}
        return df.observe(seen, *[F.count_if(condition).alias(name) for name, condition in conditions.items()])

    def rows(self) -> list[tuple[str, int]]:
        return [(name, seen.get.get(column) or 0) for name, (seen, column) in self._observed.items()]


def _workout_chain(store: TableStore, counts: RowCounts, workout_sets: DataFrame, uploads: DataFrame, parsed) -> None:
    raw, _ = apply_uploads(workout_sets, uploads, "workout_log", *parsed)
    store.write("raw_workout_log", counts.watch(raw, raw_workout_log=F.lit(True), stg_workout_log=staging.kept_set_condition()))
    staged = staging.stg_workout_log(store.read("raw_workout_log"))
    staged.createOrReplaceTempView("stg_workout_log")
    store.write("fct_workout_session", counts.watch(marts.fct_workout_session(staged), fct_workout_session=F.lit(True)))
    store.write("fct_pr_tracker", counts.watch(marts.fct_pr_tracker(store.read("fct_workout_session")), fct_pr_tracker=F.lit(True)))


def _weight_chain(store: TableStore, counts: RowCounts, weigh_ins: DataFrame, uploads: DataFrame, parsed) -> None:
    raw, _ = apply_uploads(weigh_ins, uploads, "weight_log", *parsed)
    store.write("raw_weight_log", counts.watch(raw, raw_weight_log=F.lit(True), stg_weight_log=staging.kept_weight_condition()))
    staged = staging.stg_weight_log(store.read("raw_weight_log"))
    staged.createOrReplaceTempView("stg_weight_log")
    daily = marts.fct_daily_weight(staged).select(*marts.DAILY_WEIGHT_COLUMNS)
    store.write("fct_daily_weight", counts.watch(daily, fct_daily_weight=F.lit(True)))


def refresh_all(
    spark: SparkSession, store: TableStore, workout_sets: DataFrame, weigh_ins: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Run both chains and return ``table_name, row_count`` for the seven relations."""
    parsed = store_parsed(store, uploads)
    counts, errors = RowCounts(), []
    for chain, raw in ((_workout_chain, workout_sets), (_weight_chain, weigh_ins)):
        try:
            chain(store, counts, raw, uploads, parsed)
        except Exception as exc:  # the other chain still commits; the failure is raised below
            errors.append(exc)
    if errors:
        raise errors[0]
    return spark.createDataFrame(counts.rows(), "table_name string, row_count long")
