"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by how often each occurs.  For every
sample and word, gamma and uniform variates derived from the word's hash turn
its weight into a level and a race time; the earliest word wins the sample.
Two documents agree in a sample with the probability of their generalised
Jaccard similarity, so the share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.batches import Words, add_columns, encoded, map_batches, mix, text_slices

SAMPLES = 64
# Words sampled at a time, to bound memory.
_TERMS = 1 << 13


def _uniform(hashes: np.ndarray, stream: int) -> np.ndarray:
    """Uniform variates in (0, 1) that depend on the hash and the stream alone."""
    bits = mix(hashes[:, None] + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream << 40))
    return ((bits >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def race_times(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of each (word, weight)'s arrival time in every sample.

    With r, c from Gamma(2, 1) and b uniform, the weight S is quantised to the
    level t = floor(ln S / r + b) and arrives at c / exp(r (t - b + 1)).  The time
    depends on the word and its level only, so it also identifies the pair.
    """
    r = -np.log(_uniform(hashes, 1) * _uniform(hashes, 2))
    c = -np.log(_uniform(hashes, 3) * _uniform(hashes, 4))
    b = _uniform(hashes, 5)
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / r + b)
    return np.log(c) - r * (level - b + 1)


def signatures(texts: list[bytes]) -> np.ndarray:
    """``SAMPLES`` 16-bit samples per text; equal word counts give equal rows.

    A text without words gets zeros only, so such texts are alike.
    """
    words = Words(texts)
    best = np.full((len(texts), SAMPLES), np.inf, dtype=np.float32)
    if len(words):
        codes, distinct = pd.factorize(words.hashes())
        pairs, counts = np.unique(words.text * np.int64(len(distinct)) + codes, return_counts=True)
        owner, term = np.divmod(pairs, len(distinct))
        # A word of the same count in several texts is sampled once.
        which, items = pd.factorize(term * np.int64(len(words) + 1) + counts)
        term, counts = np.divmod(items, len(words) + 1)
        order = np.argsort(which, kind="stable")
        which, owner = which[order], owner[order]
        for a in range(0, len(items), _TERMS):
            lo, hi = np.searchsorted(which, (a, a + _TERMS))
            times = race_times(distinct[term[a : a + _TERMS]], counts[a : a + _TERMS])
            by_text = np.argsort(owner[lo:hi], kind="stable")
            texts_here, starts = np.unique(owner[lo:hi][by_text], return_index=True)
            for b in range(0, len(texts_here), 64):
                ends = starts[b + 64] if b + 64 < len(starts) else hi - lo
                rows = by_text[starts[b] : ends]
                least = np.minimum.reduceat(times[which[lo:hi][rows] - a], starts[b : b + 64] - starts[b], axis=0)
                best[texts_here[b : b + 64]] = np.minimum(best[texts_here[b : b + 64]], least)
    samples = (mix(best.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(">u2")
    samples[~np.isfinite(best)] = 0
    return samples


def as_text(samples: np.ndarray) -> list[str]:
    """Each row of samples as one string of hexadecimal digits, four per sample."""
    return [row.tobytes().hex() for row in samples]


def _fingerprint(batches):
    for batch in text_slices(batches):
        yield batch, [pa.array(as_text(signatures(encoded(batch.column("text")))), pa.string())]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``fingerprint``.  NULL counts as the empty text; a column of that name is replaced."""
    return add_columns(docs, "fingerprint string", _fingerprint)


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches):
    """Rows come in order, each followed by its next document; rows marked ``copy`` only serve as such."""
    held = None
    for batch in text_slices(batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        n = batch.num_rows - 1
        held = batch.slice(n)
        texts = batch.column("text").to_pylist()
        edited = [_edit(a, b).encode() for a, b in zip(texts, texts[1:], strict=False)]
        own, other = signatures([t.encode() for t in texts]), signatures(edited)
        columns = {
            "doc_id": batch.column("doc_id").slice(0, n),
            "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(as_text(own[:n]), pa.string()),
            "edited_fingerprint": pa.array(as_text(other), pa.string()),
            "near_edited": pa.array((own[:n] == other).mean(axis=1), pa.float64()),
            "near_next": pa.array((own[:n] == own[1:]).mean(axis=1), pa.float64()),
        }
        yield pa.RecordBatch.from_pydict(columns).filter(pc.invert(batch.column("copy").slice(0, n)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited form of it, and its neighbour, to show what an edit of known size does.

    The next document is the one with the next smaller ``doc_id`` (after the
    smallest, the largest; NULL comes last; equal ids follow in a fixed order
    of their texts).  In the edited form the second half of the characters
    gives way to as many from the start of the next document.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (shares of equal samples).  NULL counts as the empty text; a
    single row follows itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Blocks of neighbouring ids, one per shuffle partition, so that no task orders the whole table.
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))

    @F.pandas_udf("int")
    def block_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.where(doc_id.isna(), -1, np.searchsorted(cuts, doc_id.fillna(0), side="right")))

    placed = docs.select("*", block_of("doc_id").alias("block"), F.xxhash64("text").alias("tie"))
    # The first row of each block also goes, as a copy, to the end of the block before it.
    heads = placed.groupBy("block").agg(F.max(F.struct("doc_id", "tie")).alias("head")).orderBy(F.desc("block")).collect()
    after = spark.createDataFrame(
        [(h["block"], h["head"]["doc_id"], h["head"]["tie"], heads[i - 1]["block"]) for i, h in enumerate(heads)],
        "of int, head_id long, head_tie long, goes_to int",
    )
    is_head = (F.col("block") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie"))
    own = F.struct(F.col("block"), F.lit(False).alias("copy"))
    to = F.when(F.col("of").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("goes_to").alias("block"), F.lit(True).alias("copy"))))
    # ``after`` has a row per shuffle partition at most, so it can go to every task.
    dealt = placed.join(F.broadcast(after), is_head, "left").select("doc_id", "text", "tie", F.inline(to))
    ordered = dealt.repartition("block").sortWithinPartitions("block", "copy", F.desc_nulls_last("doc_id"), F.desc("tie"))
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return map_batches(ordered.select("doc_id", "text", "copy"), _compare, schema)
