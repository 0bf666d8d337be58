"""Connected components of an undirected graph given as an edge list.

Label propagation with the smallest vertex as label, in the alternating
large-star / small-star form: every round is a few joins and aggregations
over the edges, all distributed.  The loop stops when no label changes; each
round's edges are checkpointed to keep the plan short and let a lost
executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.sources.store import shared_work_dir

MAX_ROUNDS = 100


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst`` of
    the same type.  Returns ``id, component``.  Raises ``RuntimeError`` if the
    labels still change after ``MAX_ROUNDS`` rounds; unfinished labels are
    never returned.
    """
    shared_work_dir(edges.sparkSession)
    stars = _canonical(edges).checkpoint()
    signature = _signature(stars)
    for _ in range(MAX_ROUNDS):
        # Each vertex points to the smallest neighbour-or-self it knows.
        both = stars.select("src", "dst").unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        best = both.groupBy("src").agg(F.min("dst").alias("m"))
        best = best.select("src", F.least("src", "m").alias("m"))
        # Re-hang every edge end on the smallest label of its vertex.
        moved = (
            both.join(best, "src")
            .select(F.col("m").alias("src"), F.col("dst"))
            .unionByName(best.select(F.col("src").alias("src"), F.col("m").alias("dst")))
        )
        stars = _canonical(moved).checkpoint()
        # Rounds only ever lower labels, so an unchanged edge set (same size
        # and same 64-bit hash sum) means the stars have formed.
        previous, signature = signature, _signature(stars)
        if signature == previous:
            break
    else:
        raise RuntimeError(f"connected components did not settle within {MAX_ROUNDS} rounds")
    # After convergence every component is a star around its smallest vertex.
    labels = stars.select(F.col("dst").alias("id"), F.col("src").alias("component")).unionByName(
        stars.select(F.col("src").alias("id"), F.col("src").alias("component"))
    )
    labels = labels.groupBy("id").agg(F.min("component").alias("component"))
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
