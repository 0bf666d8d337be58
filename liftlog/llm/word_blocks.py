"""Texts as blocks of numbered words, and counts fetched for them from owners of hash ranges.

A block is one row that holds some megabytes of text: its distinct words and, for
every place, the number of the word there.  To learn how often its n-grams occur in
the whole corpus, a block sends each distinct one once, with its own count, to the
owner of the n-gram's hash range.  Owners add up and answer every block that asked.
However frequent an n-gram is, each block sends it once, so no owner is overloaded,
and nothing has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext

from liftlog.llm.batches import Words, encoded, mix, text_slices

# Bytes of text in a block (or one longer text), and entries that an owner gets on average.
BLOCK_BYTES = 1 << 23
OWNER_ENTRIES = 1 << 21


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; equal bytes of neighbouring values come to stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: pa.Scalar | bytes, kind) -> np.ndarray:
    """The array that ``pack`` was given, of element type ``kind``."""
    data = data.as_py() if isinstance(data, pa.Scalar) else data
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Like ``pack``, for rising values: only their distances are kept."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def gathered(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Table, list[bytes]]]:
    """Number, rows and texts of each block; numbers are unique among the tasks of a stage."""
    number = TaskContext.get().partitionId() << 32
    held, texts, total = [], [], 0
    for batch in text_slices(batches):
        part = encoded(batch.column("text"))
        more = sum(map(len, part))
        if held and total + more > size:
            yield number, pa.Table.from_batches(held), texts
            number, held, texts, total = number + 1, [], [], 0
        held.append(batch.drop_columns(["text"]))
        texts += part
        total += more
    if held:
        yield number, pa.Table.from_batches(held), texts


def number_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, most frequent first, one place of each, and the number of the hash at every place."""
    distinct, places, numbers, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return distinct[order], places[order], rank[numbers]


def longer_keys(shorter: np.ndarray, hashes: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Keys of the n-grams that end at each place, from those of one word less; 0 where ``follows`` says that there is none.

    They have 56 bits, which keeps them smaller on their way and still apart.
    """
    out = np.zeros(len(hashes), dtype=np.uint64)
    at = np.flatnonzero(follows)
    out[at] = mix(shorter[at - 1] * np.uint64(3) + hashes[at]) & ~np.uint64(255)
    return out


def owner_bits(entries: int) -> int:
    """Leading bits of a hash that name its owner, so that ``entries`` spread as ``OWNER_ENTRIES`` says."""
    return max(0, int(entries / OWNER_ENTRIES).bit_length())


def owners(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each owner of some of the sorted ``keys`` and where its share lies."""
    if not len(keys):
        return
    own = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), dtype=np.uint64)
    starts = np.flatnonzero(np.diff(own, prepend=own[0] + np.uint64(1)))
    for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(own[a]), slice(int(a), int(b))


def merged(parts: list[np.ndarray], kind=np.uint64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype=kind)


def words_of(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    words = Words(texts)
    return words, words.hashes()
