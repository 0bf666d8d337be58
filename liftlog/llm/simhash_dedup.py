"""Near-duplicate groups by SimHash, with pivot distance tables.

Texts with few differing fingerprint bits are linked.  Fingerprints are cut into
blocks of bits, and meet where all blocks but four are equal, which every pair within
four bits satisfies.  More fingerprints get more blocks: six make keys of 21 bits, seven
of 27 and eight of 32, so that few unlike ones meet at any size.  There, a table of Hamming distances to reference fingerprints (pivots) discards
most pairs: by the triangle inequality no coordinate of a linked pair differs by
more than the bit limit.  The rest is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.batches import add_columns, encoded, text_slices
from liftlog.llm.storage import set_aside
from liftlog.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fewest and most blocks that a fingerprint is cut into, and how many unlike fingerprints may share a key on average.
BLOCKS = (6, 8)
KEY_ROWS = 64
# Larger groups are split into tiles that are compared pairwise by different tasks.
TILE_ROWS = 4_096
PIVOTS = np.random.default_rng(9).integers(0, 1 << 64, 16, dtype=np.uint64)
_SHINGLES = 1 << 16


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the lower-cased (A-Z) words' shingles, as a signed integer; 0 without words."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)] if words else []
    else:
        ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
        starts = [0, *(e + 1 for e in ends[:-1])]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _SHINGLES):
        some = np.array(hashes[i : i + _SHINGLES], dtype="<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` as a long.  NULL and blank texts get 0."""

    def run(batches):
        for batch in text_slices(batches):
            yield batch, [pa.array([simhash(t, size) for t in encoded(batch.column("text"))], pa.int64())]

    return add_columns(docs, "fingerprint long", run)


def _spanning_links(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is linked within a cell; rows come sorted by cell and distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(prints))
    links = []
    left = label[:-1]
    step = 1
    while len(left):
        right = left + step
        # Distances to the first pivot only grow within a cell, so a row that is past its limit is done.
        near = (cell[left] == cell[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        open_ = label[left] != label[right]
        a, b = left[open_], right[open_]
        close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        verified = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for x, y in zip(a[verified].tolist(), b[verified].tolist(), strict=True):
            if label[x] != label[y]:
                links.append((x, y))
                # Cells are contiguous: only this one can hold the label that goes.
                lo, hi = np.searchsorted(cell, cell[x], "left"), np.searchsorted(cell, cell[x], "right")
                part = label[lo:hi]
                part[part == label[y]] = label[x]
        step += 1
        left = left[left + step < len(prints)]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return prints[a], prints[b]


def key_masks(count: int) -> list[int]:
    """The bits (as signed numbers) that make the keys of ``count`` fingerprints; any two within ``MAX_BITS`` agree on one of them."""
    fewest, most = BLOCKS
    n = next((n for n in range(fewest, most) if count <= KEY_ROWS << 64 * (n - MAX_BITS) // n), most)
    ends = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, n - MAX_BITS)]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_bits`` of each other, directly or in steps."""
    distinct = prints.select("fingerprint").distinct()
    count = prints.agg(F.approx_count_distinct("fingerprint")).first()[0]
    tables = [F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(key_masks(count))]
    placed = distinct.select("fingerprint", F.explode(F.array(*tables)).alias("at")).select("fingerprint", F.xxhash64("at.table", "at.bits").alias("cell"))
    crowded = placed.groupBy("cell").count().where(F.col("count") > TILE_ROWS).select(
        "cell", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda u: F.struct(F.least(u, tile).alias("a"), F.greatest(u, tile).alias("b")))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    dealt = placed.join(crowded, "cell", "left").select(
        "fingerprint", "cell", F.inline(F.when(F.col("tiles").isNull(), alone).otherwise(others))
    )
    pivot = F.lit(int(PIVOTS[:1].view(np.int64)[0]))
    dealt = dealt.select("fingerprint", F.xxhash64("cell", "a", "b").alias("cell"), F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)).alias("distance"))

    def run(batches):
        held = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            cells = batch.column("cell").to_numpy()
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            held = batch.slice(whole)
            yield from links_of(batch.slice(0, whole))
        if held is not None:
            yield from links_of(held)

    def links_of(batch):
        if batch.num_rows > 1:
            a, b = _spanning_links(batch.column("cell").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_pydict({"src": pa.array(a.view(np.int64)), "dst": pa.array(b.view(np.int64))})

    return dealt.repartition("cell").sortWithinPartitions("cell", "distance").mapInArrow(run, "src long, dst long")


def _grouped(docs: DataFrame, size: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The stored documents, numbered, and for each fingerprint its group's ``component_id`` and the row that stands for it."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    row = F.struct(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])
    numbered = add_fingerprints(packed, size).select(row.alias("row"), "fingerprint", F.monotonically_increasing_id().alias("number"))
    stored = set_aside(numbered, "simhash-documents")
    links = linked_fingerprints(stored, max_bits).distinct()
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    groups = connected_components(ends, links).withColumnRenamed("id", "fingerprint")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number"))
    prints = stored.groupBy("fingerprint").agg(first.alias("first")).join(groups, "fingerprint", "left")
    prints = prints.withColumn("component", F.coalesce("component", "fingerprint"))
    named = prints.groupBy("component").agg(F.min("first").alias("chosen"))
    return stored, prints.join(named, "component").select("fingerprint", F.col("chosen.doc_id").alias("component_id"), F.col("chosen.number").alias("kept"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    A link joins fingerprints that differ in at most ``max_bits`` (4 at most)
    bits.  NULL and blank texts share fingerprint 0.  Rows with a NULL ``doc_id``
    join groups but do not name them; a group of such rows only has a NULL
    ``component_id``.  Repeated rows are kept.
    """
    stored, prints = _grouped(docs.drop("fingerprint", "component_id"), size, max_bits)
    return stored.join(prints, "fingerprint").select("row.*", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates: the one with the smallest ``doc_id``.

    Groups are those of ``near_duplicate_groups``.  Of rows with the same id one
    stays; a NULL ``doc_id`` stands for its group only if all of them are NULL.
    """
    stored, prints = _grouped(docs, size, max_bits)
    kept = prints.select(F.col("kept").alias("number")).distinct()
    return stored.join(kept, "number", "left_semi").select("row.*")
