"""Vectorised helpers for Arrow batches of texts.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  UTF-8 never uses these bytes
inside a longer character, so words can be found on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 21
CHUNK_WORDS = 1 << 17
# Bytes and rows of one batch that Spark hands to a Python worker.  The defaults suit short rows.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 22, "spark.sql.execution.arrow.maxRecordsPerBatch": 2_000}

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(b" \t\n\v\f\r")] = True
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text.

    Memory in the Python worker then depends on the longest text, not on how
    many rows Spark packs into a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Workers are used again; what this task no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, make, schema) -> DataFrame:
    """``df.mapInArrow``, with the session's batch limits lowered to ``BATCH_LIMITS`` where they are higher."""
    conf = df.sparkSession.conf
    for name, limit in BATCH_LIMITS.items():
        current = conf.get(name)
        if not current.isdigit() or not 0 < int(current) <= limit:
            conf.set(name, str(limit))
    return df.mapInArrow(make, schema)


def add_columns(df: DataFrame, columns: str, make) -> DataFrame:
    """``df`` with the DDL ``columns`` appended, computed by ``make`` from an iterator of Arrow batches.

    ``make`` yields pairs of a batch and the list of new arrays for its rows.
    Columns of ``df`` with these names are replaced.
    """
    new = T.StructType.fromDDL(columns)
    df = df.drop(*new.names)

    def run(batches):
        for batch, made in make(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *new.names])

    return map_batches(df, run, T.StructType([*df.schema.fields, *new.fields]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; NULL counts as none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def encoded(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; NULL becomes the empty text."""
    return [t or b"" for t in texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts: byte positions, text number and 64-bit hash of each.

    ``first[i]`` is the number of words before text ``i``, so the words of
    text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        begins = np.cumsum(lengths + 1) - lengths - 1
        solid = np.zeros(len(self.data) + 2, dtype=np.int8)
        solid[1:-1] = ~_IS_SPACE[self.data]
        edges = np.diff(solid)
        self.start = np.flatnonzero(edges == 1)
        self.end = np.flatnonzero(edges == -1)
        self.first = np.append(np.searchsorted(self.start, begins), len(self.start))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word's bytes, equal for equal words everywhere."""
        out = np.empty(len(self), dtype=np.uint64)
        for a in range(0, len(self), CHUNK_WORDS):
            start, end = self.start[a : a + CHUNK_WORDS], self.end[a : a + CHUNK_WORDS]
            lengths = end - start
            begins = np.cumsum(lengths) - lengths
            within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
            data = self.data[np.repeat(start, lengths) + within].astype(np.uint64) + np.uint64(1)
            out[a : a + CHUNK_WORDS] = np.add.reduceat(data * _powers(int(lengths.max()))[within], begins)
        return mix(out)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """An order-sensitive hash of every ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + hashes[i : i + n])
    return out
