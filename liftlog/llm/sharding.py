"""Uniform shuffle of a table into shards of exact size.

A communication matrix says how many rows each stored part sends to each
shard.  It is drawn from the multivariate hypergeometric distribution, which
is the law these counts have under a uniform random permutation of the whole
table.  Rows are permuted inside their part, exchanged by the matrix, and
permuted again inside their shard; together that is a uniform shuffle, and no
task ever holds more than one part or one slice of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlog.llm.storage import set_aside

SLICE_ROWS = 20_000
# A matrix up to this size is sent to every task; a larger one is joined by part.
BROADCAST_BYTES = 1 << 25
# monotonically_increasing_id numbers the rows of each part in strides of this size.
_STRIDE = 1 << 33


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows each part sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(part_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[rng.permutation(shards)[: total % shards]] += 1
    matrix = np.zeros((len(part_rows), shards), dtype=np.int64)
    for i, n in enumerate(part_rows):
        # A chain of univariate draws gives the multivariate law without a limit on the population.
        left, free = n, int(room.sum())
        for j in range(shards):
            if not left:
                break
            free -= int(room[j])
            matrix[i, j] = left if not free else _draw(rng, int(room[j]), free, left)
            left -= int(matrix[i, j])
        room -= matrix[i]
    return matrix


def _draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, sample))
    # Beyond numpy's range the law is inverted: its terms follow from each other, outwards from the
    # mean, and those over 40 standard deviations away are less than the smallest number.
    total = good + bad
    mean = sample * good / total
    reach = int(40 * np.sqrt(mean * (bad / total))) + 40
    low, high = max(0, sample - bad, int(mean) - reach), min(good, sample, int(mean) + reach)
    taken = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - taken) + np.log(sample - taken) - np.log(taken + 1) - np.log(bad - sample + taken + 1)
    law = np.concatenate([[0.0], np.cumsum(steps)])
    law = np.cumsum(np.exp(law - law.max()))
    return low + int(np.searchsorted(law, rng.random() * law[-1], side="right"))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in its shard).

    Shard sizes differ by one row at most.  Columns named ``shard`` or
    ``slot`` are replaced.  Rows may repeat and hold NULLs anywhere; equal
    rows are placed separately.  An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    # First permutation: a random order inside each part, from each row's own number, so that
    # copies of a row part.  The new numbers are stored with the rows, so a repeated task cannot
    # renumber them.
    mixed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("key"))
    mixed = mixed.sortWithinPartitions("key").select("row", F.monotonically_increasing_id().alias("number"))
    parts = set_aside(mixed, "shuffle-parts").withColumn("part", F.shiftrightunsigned("number", 33))

    # One count per stored part reaches Spark's driver, never a row.
    sizes = sorted(parts.groupBy("part").count().collect())
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    bounds = df.sparkSession.createDataFrame(
        [(r["part"], c) for r, c in zip(sizes, np.cumsum(matrix, axis=1).tolist(), strict=True)],
        "part long, bounds array<long>",
    )
    if matrix.nbytes <= BROADCAST_BYTES:
        bounds = F.broadcast(bounds)
    # Second permutation: a fresh random key per row, cut into slices of even width so that many
    # tasks share the ordering of one shard.
    slices = max(1, int(matrix.sum()) // (shards * SLICE_ROWS))
    within = F.col("number") % F.lit(_STRIDE)
    key = F.xxhash64(F.lit(seed + 1), "number")
    placed = parts.join(bounds, "part").select(
        "row",
        F.size(F.filter("bounds", lambda b: b <= within)).alias("shard"),
        F.pmod(F.shiftright(key, 20), F.lit(slices)).alias("slice"),
        key.alias("key"),
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key"))
    return (
        placed.withColumn("rank", rank)
        .join(offsets, ["shard", "slice"])
        .select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))
    )
