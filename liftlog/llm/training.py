"""Bounded samples of labelled documents for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents of each class, chosen by a hash of ``doc_id``.

    ``learn`` is a condition on ``doc_id`` that training rows must meet.  Rows
    without a label or ``doc_id`` are left out.  All labelled rows are used when
    there are fewer.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known if learn is None else known.where(learn)
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(rows) for c in (0, 1)]
    return docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]).distinct(), "doc_id").select("text", "label")
