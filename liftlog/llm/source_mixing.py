"""Mix sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end, and the word
stream is cut into blocks of equal length.  A schedule of slots says which
source is read next: slot t falls on the t-th golden-ratio point, which the
cumulative target weights map to a source.  These points cover every stretch of
the schedule evenly, so each part of the mix has the target proportions.  The
n-th slot of a source reads its n-th block, starting over after the last one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlog.llm.storage import set_aside

BLOCK_WORDS = 64
MAX_PASSES = 3
WEIGHTS = (5, 2, 1)
# Slots or documents that one task puts in order.
CHUNK = 1 << 12
# The list of sources is sent to every task up to this length, and joined beyond it.
BROADCAST_SOURCES = 100_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def share_out(sizes: list[int], weights: list[float], passes: int = MAX_PASSES) -> list[float]:
    """Targets that sum to the total size, in proportion to the weights, none above ``passes`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(passes * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def count_words(text: str):
    """Number of words (runs without ASCII white space) of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _ranked(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``before``: the sum of ``amount`` over earlier rows of the same ``src``; each ``part`` is ordered by its own task."""
    parts = rows.groupBy("src", "part").agg(F.sum(amount).alias("in_part"))
    earlier = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("src", "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("offset"))
    here = Window.partitionBy("src", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("here", F.coalesce(F.sum(amount).over(here), F.lit(0)))
        .join(offsets, ["src", "part"])
        .withColumn("before", F.col("offset") + F.col("here"))
        .drop("offset", "here", "part")
    )


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """Decide how much of every document the mix reads.

    ``docs`` has ``source`` and ``size`` (its words).  Sources take the
    ``weights`` in turn, ordered by code point, NULL last.  Adds source_size,
    target (words the mix should take from the source), pieces (for each pass
    over the source that reads the document: pass, first_word, end_word and
    slot, the place in the schedule) and taken, the words read in all.  A
    document without words has no pieces.  The same rows and seed give the same
    mix; repeated rows are mixed separately; an empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "pieces", "taken")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("of"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    rows = set_aside(packed.withColumn("number", F.monotonically_increasing_id()), "mix-documents")

    # One row per source reaches Spark's driver.
    sizes = {r["of"]: (r["size"], r["n"]) for r in rows.groupBy("of").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    words = [sizes[s][0] for s in names]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(names))], passes)
    sources = spark.createDataFrame(
        [(s, i, words[i], targets[i], -(-words[i] // BLOCK_WORDS), 1 + sizes[s][1] // CHUNK) for i, s in enumerate(names)],
        f"name {rows.schema['of'].dataType.simpleString()}, src int, source_size long, target double, blocks long, parts long",
    )

    if len(names) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    bounds = np.cumsum(targets) / max(sum(targets), 1.0)

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy().astype(np.uint64) + np.uint64(1)) * _GOLDEN
        return pd.Series(np.searchsorted(bounds[:-1], points / 2.0**64, side="right").astype(np.int32))

    slots = spark.range(round(sum(words) / BLOCK_WORDS) if sum(words) >= BLOCK_WORDS else min(sum(words), 1)).select(
        F.col("id").alias("slot"), source_of("id").alias("src"), F.floor(F.col("id") / CHUNK).alias("part"), F.lit(1).alias("one")
    )
    read = _ranked(slots, ["slot"], "one").join(sources.select("src", "blocks"), "src")
    read = read.select("src", "slot", (F.col("before") % F.col("blocks")).alias("block"), F.floor(F.col("before") / F.col("blocks")).alias("pass"))
    # Rounding may give a source at its limit one slot too many.
    read = read.where(F.col("pass") < passes)

    # The order depends on what is in a row, not on where it was stored.
    key = F.xxhash64(F.lit(seed), "row")
    known = rows.join(sources, F.col("of").eqNullSafe(F.col("name"))).drop("of", "name")
    laid = known.where(F.col("size") > 0).select("number", "src", "size", key.alias("key"), "parts")
    width = F.lit(2.0**64) / F.col("parts")
    laid = laid.withColumn("part", F.floor((F.col("key") + F.lit(2.0**63)) / width))
    laid = _ranked(laid, ["key", "number"], "size").withColumn("end", F.col("before") + F.col("size"))
    blocks = laid.select("number", "src", "before", "end", F.explode(F.expr(f"sequence(before div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")).alias("block"))
    first = F.greatest(F.col("block") * BLOCK_WORDS, "before") - F.col("before")
    last = F.least((F.col("block") + 1) * BLOCK_WORDS, "end") - F.col("before")
    pieces = blocks.join(read, ["src", "block"]).groupBy("number", "pass").agg(
        F.min(first).alias("first_word"), F.max(last).alias("end_word"), F.min("slot").alias("slot")
    )
    taken = pieces.groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct("pass", "first_word", "end_word", "slot"))).alias("pieces"),
        F.sum(F.col("end_word") - F.col("first_word")).alias("taken"),
    )
    return known.join(taken, "number", "left").select(
        "row.*", "source_size", "target", "pieces", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time the mix reads it, with the words read as its ``text``.

    Whole documents keep their text as it is; where a block boundary cuts one,
    the words of the part are joined by one space.  Other columns stay as they are.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    mixed = mix_sources(docs.select("text", "source", others.alias("others"), count_words("text").alias("size")))
    rows = mixed.select("text", "others", "size", F.explode("pieces").alias("piece"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, F.col("piece.first_word").cast("int") + 1, (F.col("piece.end_word") - F.col("piece.first_word")).cast("int")), " ")
    whole = (F.col("piece.first_word") == 0) & (F.col("piece.end_word") == F.col("size"))
    return rows.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).select(*["text" if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])
