"""One name for exercises that were logged under near-identical spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.plans.staging import exercise_rules


def unified_names(staged_sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each spelling in ``clusters`` (``exercise, cluster``) the ``name`` of its cluster and its number of ``sets``.

    A cluster is named after its most used spelling, over all athletes; of equally
    used ones, the first in code-point order.
    """
    used = staged_sets.groupBy("exercise").agg(F.count(F.lit(1)).alias("sets"))
    members = clusters.join(used, "exercise")
    names = members.groupBy("cluster").agg(F.min(F.struct((-F.col("sets")).alias("rank"), "exercise")).alias("best"))
    return members.join(names.select("cluster", F.col("best.exercise").alias("name")), "cluster").select("exercise", "name", "sets")


def rename_exercises(staged_sets: DataFrame, names: DataFrame) -> DataFrame:
    """Staged sets under the names of ``names``; what follows from an exercise's name follows from the new one."""
    renamed = staged_sets.join(names.select("exercise", "name"), "exercise", "left")
    name = F.coalesce("name", "exercise")
    is_unilateral, expected_sets = exercise_rules(name)
    changed = {"exercise": name.alias("exercise"), "is_unilateral": is_unilateral, "expected_sets": expected_sets}
    return renamed.select(*[changed.get(c, F.col(c)) for c in staged_sets.columns])
