"""Remove long passages that an earlier document already has, with full-text indexes.

A window is a run of consecutive words.  Each window is routed by the smallest
hash among its shorter word sequences, so equal windows meet in the same shard
wherever they come from.  In a shard, stretches of earlier documents are stored in an
FM-index and those of later documents are streamed backwards through it, which tells
how long the match at each of their words is and which earlier document has it.  Only sequences that occur in more than one
document are routed at all, which a filter of fixed size decides.  Where a sequence
has more surroundings than one index takes, as a quote or footer in very many
documents, its windows are compared one by one by a hash of the whole window, which
spreads them over the cluster.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.llm.batches import Words, encoded, map_batches, text_slices, window_hashes
from liftlog.llm.fm_index import PassageIndex
from liftlog.llm.storage import set_aside

WINDOW_WORDS = 50
# Length of the sequences that route a window; shared lines shorter than this send nothing.
ANCHOR_WORDS = 20
# The filter of repeated anchors has 2**FILTER_BITS bits (16 MB) at any size of input.
FILTER_BITS = 27
# Words that one index takes.  Windows whose anchor brings more than this are compared without an index.
INDEX_WORDS = 1 << 20
_LAST = (1 << 63) - 1


def _routes(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: the anchor, the first and the last window's first word."""
    if len(words) < window:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 2
    least, covered, want = window_hashes(hashes, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while covered < want:
        step = min(covered, want - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = np.flatnonzero(words.text[: len(least)] == words.text[window - 1 :])
    anchor = least[at]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (words.text[at[1:]] != words.text[at[:-1]])
    first = np.flatnonzero(fresh)
    return anchor[first], at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at


def _bit(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _has(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = _bit(anchors)
    return (bits[bit >> 6] >> (bit & 63)) & 1 == 1


def _anchor_filters(keyed: DataFrame, window: int, index_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters with a bit per hash value: anchors in more than one document that fit an index, and those that do not."""

    def run(batches):
        for batch in text_slices(batches):
            words = Words(encoded(batch.column("text")))
            anchor, first, last = _routes(words, words.hashes(), window)
            document = batch.column("document").to_numpy()[words.text[first]]
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchor.view(np.int64)), "document": pa.array(document), "size": pa.array(last - first + window)})

    anchors = map_batches(keyed.select("text", "document"), run, "anchor long, document long, size long")
    spread = anchors.groupBy("anchor").agg(F.min("document").alias("a"), F.max("document").alias("b"), F.sum("size").alias("size")).where("a <> b")
    bit = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))")
    crowded = F.when(F.col("size") > index_words, mask).otherwise(F.lit(0))
    rows = spread.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(mask).alias("bits"), F.bit_or(crowded).alias("crowded"))
    # At most 2**(FILTER_BITS - 6) numbers reach Spark's driver, whatever the input.
    found = rows.toPandas()
    repeated, crowded = np.zeros((2, 1 << (FILTER_BITS - 6)), dtype=np.int64)
    word = found["word"].to_numpy(dtype=np.int64)
    repeated[word], crowded[word] = found["bits"].to_numpy(dtype=np.int64), found["crowded"].to_numpy(dtype=np.int64)
    return repeated & ~crowded, crowded


def _crowded_repeats(keyed: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """Like ``_repeats``, for windows with an anchor in ``crowded``: each meets its equals by its own hash."""
    filter_bits = keyed.sparkSession.sparkContext.broadcast(crowded)

    def run(batches):
        for batch in text_slices(batches):
            words = Words(encoded(batch.column("text")))
            hashes = words.hashes()
            anchor, first, last = _routes(words, hashes, window)
            wanted = _has(filter_bits.value, anchor)
            if not wanted.any():
                continue
            anchor, first, count = anchor[wanted], first[wanted], (last - first + 1)[wanted]
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            text = words.text[at]
            columns = {
                "anchor": np.repeat(anchor, count).view(np.int64),
                "whole": window_hashes(hashes, window)[at].view(np.int64),
                "document": batch.column("document").to_numpy()[text],
                "doc_id": batch.column("doc_id").to_numpy()[text],
                "first": at - words.first[text],
            }
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    windows = set_aside(map_batches(keyed, run, "anchor long, whole long, document long, doc_id long, first long"), "crowded-windows")
    least = windows.groupBy("anchor", "whole").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    later = windows.join(least, ["anchor", "whole"]).where("least < doc_id")
    return later.select("document", "doc_id", "first", (F.col("first") + window).alias("end"))


def _stretches(keyed: DataFrame, window: int, anchors: np.ndarray) -> DataFrame:
    """The stretches of text (``words``, as hashes) around each ``anchor`` of the filter ``anchors``, with their ``owners``."""
    repeated = keyed.sparkSession.sparkContext.broadcast(anchors)

    def stretches(batches):
        bits = repeated.value
        for batch in text_slices(batches, size=1 << 23):
            words = Words(encoded(batch.column("text")))
            hashes = words.hashes()
            anchor, first, last = _routes(words, hashes, window)
            wanted = _has(bits, anchor)
            documents, ids = batch.column("document").to_numpy(), batch.column("doc_id").to_numpy()
            # Copies of a stretch within a batch travel once, with all their owners.
            owners: dict[tuple[int, bytes], list[dict]] = defaultdict(list)
            text = words.text[first]
            for a, i, j, t in zip(anchor[wanted].view(np.int64).tolist(), first[wanted].tolist(), last[wanted].tolist(), text[wanted].tolist(), strict=True):
                owners[a, hashes[i : j + window].tobytes()].append({"document": documents[t], "doc_id": ids[t], "first": i - int(words.first[t])})
            items = list(owners.items())
            for i in range(0, len(items), 5_000):
                keys, values = zip(*items[i : i + 5_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.binary()), pa.array(values, owner_type)],
                    ["anchor", "words", "owners"],
                )

    owner_type = pa.list_(pa.struct([("document", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64())]))
    return keyed.mapInArrow(stretches, "anchor long, words binary, owners array<struct<document:bigint,doc_id:bigint,first:bigint>>")


def _repeats(keyed: DataFrame, window: int, index_words: int) -> DataFrame:
    """``document``, ``doc_id`` and the words (first, end) covered by windows that an earlier document has."""
    fitting, crowded = _anchor_filters(keyed, window, index_words)
    shards = _stretches(keyed, window, fitting).repartition("anchor").sortWithinPartitions("anchor")

    def search(batches):
        held, size = [], 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            for a, b in zip(cuts, np.append(cuts[1:], batch.num_rows), strict=True):
                part = batch.slice(a, b - a)
                # An index is closed only between anchors, whose stretches must stay together.
                if size > index_words and held[-1].column("anchor")[0].as_py() != anchors[a]:
                    yield _search(held, window)
                    held, size = [], 0
                held.append(part)
                size += part.column("words").nbytes // 8
        if held:
            yield _search(held, window)
        pa.default_memory_pool().release_unused()

    found = shards.mapInArrow(search, "document long, doc_id long, first long, end long")
    return found.unionByName(_crowded_repeats(keyed, window, crowded)) if crowded.any() else found


def _within(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    return np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _earlier(symbols: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, least: np.ndarray, window: int) -> np.ndarray:
    """For every word of the stretches, a document before the stretch's own ``least`` with the window that starts there, else ``least``.

    The stretches of an anchor are numbered by document.  For each binary digit, those
    with a 0 are stored and those with a 1 streamed, so a stretch has met every earlier
    one of its anchor once all digits are done.  A stretch whose windows are all found
    drops out: the first document with a window never does.
    """
    begin, windows = np.cumsum(lengths) - lengths, lengths - window + 1
    earlier = np.repeat(least, lengths)
    order = np.lexsort((least, anchors))
    first = np.flatnonzero(np.append(True, anchors[order][1:] != anchors[order][:-1]))
    sizes = np.diff(np.append(first, len(order)))
    number, together = np.empty_like(order), np.empty_like(order)
    number[order] = np.arange(len(order)) - np.repeat(first, sizes)
    together[order] = np.repeat(sizes, sizes)
    open_ = np.ones(len(order), dtype=bool)
    for digit in range(int(sizes.max() - 1).bit_length()):
        later = (number >> digit) & 1 == 1
        stored, streamed = np.flatnonzero(open_ & ~later & (together > 1 << digit)), np.flatnonzero(open_ & later)
        if not len(streamed):
            continue
        codes, _ = pd.factorize(symbols[_within(begin[np.append(stored, streamed)], lengths[np.append(stored, streamed)])])
        held = int(lengths[stored].sum())
        index = PassageIndex(codes[:held] + 1, lengths[stored], least[stored], window, int(codes.max()) + 1)
        at = _within(begin[streamed], lengths[streamed])
        matched, owner = index.matches(codes[held:] + 1, lengths[streamed])
        long = matched >= window
        earlier[at[long]] = np.minimum(earlier[at[long]], owner[long])
        found = np.add.reduceat(earlier[at] < np.repeat(least[streamed], lengths[streamed]), np.cumsum(lengths[streamed]) - lengths[streamed], dtype=np.int64)
        open_[streamed] = found < windows[streamed]
    return earlier


def _search(parts: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Find the windows of whole anchors' stretches that an earlier document has."""
    table = pa.Table.from_batches(parts)
    stretches: dict[bytes, int] = {}
    number = np.array([stretches.setdefault(w, len(stretches)) for w in table.column("words").to_pylist()], dtype=np.int64)
    lengths = np.fromiter((len(w) // 8 for w in stretches), dtype=np.int64, count=len(stretches))
    anchors = np.empty(len(stretches), dtype=np.int64)
    anchors[number] = table.column("anchor").to_numpy()
    lists = table.column("owners").combine_chunks()
    each = np.repeat(number, np.diff(lists.offsets.to_numpy()))
    owners = lists.flatten()
    document, doc_id, first = (owners.field(c).to_numpy() for c in ("document", "doc_id", "first"))
    least = np.full(len(stretches), _LAST)
    np.minimum.at(least, each, doc_id)
    earlier = _earlier(np.frombuffer(b"".join(stretches), dtype=np.uint64), lengths, anchors, least, window)

    # Later owners of a stretch lose all of it, the first ones what is found in other stretches.
    begin = np.cumsum(lengths) - lengths
    copied = np.flatnonzero(doc_id > least[each])
    own = np.flatnonzero((doc_id == least[each]) & np.logical_or.reduceat(earlier < np.repeat(least, lengths), begin)[each])
    count = lengths[each[own]] - window + 1
    owner, offset = np.repeat(own, count), _within(np.zeros_like(count), count)
    gone = earlier[begin[each[owner]] + offset] < doc_id[owner]
    owner, offset = owner[gone], offset[gone]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    a = np.flatnonzero(fresh)
    b = np.append(a[1:], len(owner)) - 1 if len(a) else a
    of = np.append(copied, owner[a])
    start, end = (np.append(x, y) for x, y in ((np.zeros_like(copied), offset[a]), (lengths[each[copied]], offset[b] + window)))
    return pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in {"document": document[of], "doc_id": doc_id[of], "first": first[of] + start, "end": first[of] + end}.items()})


def _remove(batches):
    for batch in text_slices(batches):
        texts, sizes, removed = [], [], []
        for text, cuts in zip(encoded(batch.column("text")), batch.column("cuts").to_pylist(), strict=True):
            words = text.split()
            gone = np.zeros(len(words), dtype=bool)
            for cut in cuts or ():
                gone[cut["first"] : cut["end"]] = True
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            texts.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if cuts else text)
        left = pa.array(texts, pa.binary(), mask=batch.column("text").is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), left, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, index_words: int = INDEX_WORDS) -> DataFrame:
    """``docs`` without the words of windows that a document with a smaller ``doc_id`` also has.

    ``text`` becomes what is left, joined by single spaces, where anything was
    removed, and stays as it is elsewhere; n_words (before) and n_removed are
    added.  Windows are judged on the texts as given.  A NULL ``doc_id`` counts as
    larger than any other; rows with equal ids take nothing from each other.  A
    NULL text has no words and stays NULL.  ``index_words`` bounds what one anchor
    brings to an index and does not change the result.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"a window needs more than {ANCHOR_WORDS} words")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"))
    keyed = packed.withColumn("document", F.xxhash64("doc_id", "text"))
    cuts = _repeats(keyed.select("text", "document", "doc_id"), window, index_words).groupBy("document", "doc_id").agg(F.collect_list(F.struct("first", "end")).alias("cuts"))
    joined = keyed.join(cuts, ["document", "doc_id"], "left").select("row", "text", "cuts")
    cleaned = map_batches(joined, _remove, T.StructType([packed.schema["row"], packed.schema["text"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
    return cleaned.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in names], "n_words", "n_removed")
