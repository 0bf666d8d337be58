"""Row positions and sliding row frames that stay parallel under key skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  One key (a shared login, a log loaded many times) may hold a large
share of all rows, so these operators never sort a whole key in one task:

1. Rows are collapsed to *runs* of equal ``(keys, major, minor)`` values with
   a partial (map-side) count.
2. Start offsets come from two small windows: one over the distinct
   ``major`` values of a key (a calendar of days) and one over the distinct
   ``minor`` values inside each ``(key, major)``.
3. Runs are expanded back into rows, tagged with fixed-size *chunks* of
   positions; each chunk also receives the ``halo`` rows just before it.
4. Row frames are evaluated per ``(key, chunk)``: every window partition
   holds at most ``chunk_rows + halo`` rows, however large the key.

Rows that are equal in ``(keys, major, minor)`` are interchangeable, so the
runs carry everything the output needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 17


def run_offsets(df: DataFrame, keys: Sequence[str], major: str, minor: str) -> DataFrame:
    """Collapse rows into runs and give each run its 0-based start position.

    Returns ``keys + [major, minor, run_rows, run_start]``; positions order
    rows by ``major`` then ``minor`` ascending within ``keys``.  The two
    windows see one row per distinct ``major`` value of a key and one row
    per distinct ``minor`` value of a ``(key, major)``, never raw rows.
    """
    keys = list(keys)
    runs = df.groupBy(*keys, major, minor).agg(F.count(F.lit(1)).alias("run_rows"))
    majors = runs.groupBy(*keys, major).agg(F.sum("run_rows").alias("_major_rows"))
    before_major = Window.partitionBy(*keys).orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    majors = majors.select(
        *keys, major, F.coalesce(F.sum("_major_rows").over(before_major), F.lit(0)).alias("_major_start")
    )
    before_minor = Window.partitionBy(*keys, major).orderBy(minor).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_minor_start", F.coalesce(F.sum("run_rows").over(before_minor), F.lit(0)))
    return runs.join(majors, on=[*keys, major]).select(
        *keys, major, minor, "run_rows", (F.col("_major_start") + F.col("_minor_start")).alias("run_start")
    )


def expand_runs(runs: DataFrame, halo: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Expand runs back into rows with ``position``, ``chunk`` and ``is_halo``.

    A row at position ``p`` belongs to chunk ``p // chunk_rows``; the last
    ``halo`` rows of each chunk are also copied into the next chunk with
    ``is_halo`` true.  Arrays stay bounded: chunk ids first, then at most
    ``chunk_rows + halo`` positions per run and chunk.
    """
    start = F.col("run_start")
    end = start + F.col("run_rows")  # exclusive
    c = F.lit(chunk_rows).cast("long")
    first_chunk = F.floor(start / c)
    last_chunk = F.floor((end - 1 + F.lit(halo)) / c)
    with_chunk = runs.withColumn("chunk", F.explode(F.sequence(first_chunk, last_chunk)))
    lo = F.greatest(start, F.col("chunk") * c - F.lit(halo))
    hi = F.least(end, (F.col("chunk") + 1) * c)
    with_chunk = with_chunk.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") < F.col("_hi"))
    rows = with_chunk.withColumn("position", F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)))
    return rows.withColumn("is_halo", F.col("position") < F.col("chunk") * c).drop("_lo", "_hi", "run_start")


def chunk_window(keys: Sequence[str]) -> Window:
    """Window over the rows of one key and chunk, in position order."""
    return Window.partitionBy(*keys, "chunk").orderBy("position")


def trailing_frame(keys: Sequence[str], rows: int) -> Window:
    """The current row and up to ``rows - 1`` rows before it, within a chunk."""
    return chunk_window(keys).rowsBetween(-(rows - 1), 0)


def previous_value(col: str | Column, keys: Sequence[str]) -> Column:
    """The value of the previous row in position order (NULL on a key's first row)."""
    return F.lag(col, 1).over(chunk_window(keys))
