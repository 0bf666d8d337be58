"""Phrase collocations: frequent phrases whose words belong together, per language.

Every place of the corpus starts a suffix, cut after ``MAX_WORDS`` words, at the end
of a piece of a sentence and before any rare word (no frequent phrase goes through
one).  Suffixes are parted vertically: those that share a prefix meet in one group,
and groups fit in memory.  A prefix is as long as it must be: it ends with the first
word that is not too frequent for one group, so no prefix is either.  Each group sorts
its suffixes, which makes them the leaves of a subtree, and reads the count of every
phrase from the totals of the leaves below it.  Only phrases made of nothing but very
frequent words lie in several groups; Spark adds their counts up.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.batches import map_batches, mix
from liftlog.llm.storage import set_aside
from liftlog.llm.word_blocks import OWNER_ENTRIES, gathered, merged, number_words, owner_bits, owners, pack, pack_sorted, unpack, unpack_sorted, words_of

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes when a longer one holds it at least this percentage of the times it occurs.
CONTAINED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
PLACES = ["w1", "w2", "w3", "w4"]

# Upper case becomes lower case, and what ends a piece becomes a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def _read_blocks(batches):
    """One row a block: lengths of its pieces, the word number at each place, and the distinct words with language and letters."""
    for number, rows, texts in gathered(batches):
        words, hashes = words_of([t.translate(_PLAIN) for t in texts])
        if not len(hashes):
            continue
        langs = rows.column("lang").combine_chunks().dictionary_encode()
        names = langs.dictionary.to_pylist()
        lang = langs.indices.to_numpy()[words.text]
        salts = np.array([xxhash.xxh64_intdigest(n.encode()) for n in names], dtype=np.uint64)
        distinct, places, numbers = number_words(mix(hashes ^ salts[lang]))
        # A piece ends where a line feed or the end of a text comes before the next word.
        feeds = np.cumsum(words.data == 10, dtype=np.int32)[words.start]
        starts = np.flatnonzero(np.r_[True, (np.diff(feeds) > 0) | (np.diff(words.text) > 0)])
        lengths = words.end[places] - words.start[places]
        ends = np.cumsum(lengths)
        letters = words.data[np.repeat(words.start[places] - ends + lengths, lengths) + np.arange(ends[-1])]
        yield pa.RecordBatch.from_pydict(
            {
                "block": [number],
                "n_words": [len(hashes)],
                "pieces": [pack(np.diff(starts, append=len(hashes)).astype(np.uint32))],
                "places": [pack(numbers)],
                "words": [pack(distinct)],
                "langs": [names],
                "lang": [pack(lang[places].astype(np.uint32))],
                "lengths": [pack(lengths.astype(np.uint32))],
                "letters": [pack(letters)],
            }
        )


def _ask(bits: int):
    """Each block's distinct words with their counts, dealt to the owners of their hashes."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, places = unpack(row["words"], np.uint64), unpack(row["places"], np.uint32)
                order = np.argsort(words)
                counts = np.bincount(places, minlength=len(words))[order]
                lang, lengths = unpack(row["lang"], np.uint32)[order], unpack(row["lengths"], np.uint32).astype(np.int64)
                ends = np.cumsum(lengths)
                letters = unpack(row["letters"], np.uint8)
                for owner, s in owners(words[order], bits):
                    size, end = lengths[order[s]], ends[order[s]]
                    to = np.cumsum(size)
                    own = letters[np.repeat(end - to, size) + np.arange(to[-1])]
                    made = [owner, row["block"], pack_sorted(words[order[s]]), pack(counts[s].astype(np.uint32)), row["langs"], pack(lang[s]), pack(size.astype(np.uint32)), pack(own)]
                    yield pa.RecordBatch.from_arrays([pa.array([m]) for m in made], ["owner", "block", "words", "counts", "langs", "lang", "lengths", "letters"])

    return run


def _number_frequent(bits: int, min_count: int, heavy: int):
    """Number the frequent words of one hash range and tell every block the numbers of its words.

    A number is even for words that one group can take and odd for more frequent
    ones; rare words have 0.  Rows without a block give the frequent words, and rows
    without a number the words of each language that the range holds.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        owner = rows[0]["owner"]
        keys = [unpack_sorted(r["words"]) for r in rows]
        _, first, which = np.unique(merged(keys), return_index=True, return_inverse=True)
        totals = np.bincount(which, weights=merged([unpack(r["counts"], np.uint32) for r in rows])).astype(np.int64)
        frequent = np.flatnonzero(totals >= min_count)
        frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
        numbers = np.zeros(len(totals), dtype=np.int64)
        # Owners count in steps of their number, so numbers are small and no two are equal.
        numbers[frequent] = ((np.arange(len(frequent)) << bits) + owner + 1) * 2 + (totals[frequent] > heavy)
        ends = np.cumsum([len(k) for k in keys])
        replies = [pack(a) for a in np.split(numbers[which], ends[:-1])]

        names = sorted({n for r in rows for n in r["langs"]})
        lang = merged([np.array([names.index(n) for n in r["langs"]])[unpack(r["lang"], np.uint32)] for r in rows], np.int64)[first]
        block_of = np.searchsorted(ends, first, side="right")
        texts = {}
        for b in np.unique(block_of[frequent]):
            lengths = unpack(rows[b]["lengths"], np.uint32).astype(np.int64)
            letters, stops = unpack(rows[b]["letters"], np.uint8).tobytes(), np.cumsum(lengths)
            for w in frequent[block_of[frequent] == b]:
                i = first[w] - (ends[b - 1] if b else 0)
                texts[w] = letters[stops[i] - lengths[i] : stops[i]].decode()
        per_lang = np.bincount(lang, weights=totals, minlength=len(names)).astype(np.int64)
        answered, found, langs = len(rows), len(frequent), len(names)
        return pa.table(
            {
                "owner": pa.array([owner] * (answered + found + langs), pa.int64()),
                "block": pa.array([r["block"] for r in rows] + [None] * (found + langs), pa.int64()),
                "numbers": pa.array(replies + [None] * (found + langs), pa.binary()),
                "number": pa.array([None] * answered + numbers[frequent].tolist() + [None] * langs, pa.int64()),
                "lang": pa.array([None] * answered + [names[i] for i in lang[frequent]] + names, pa.string()),
                "word": pa.array([None] * answered + [texts[w] for w in frequent] + [None] * langs, pa.string()),
                "count": pa.array([None] * answered + totals[frequent].tolist() + per_lang.tolist(), pa.int64()),
            }
        )

    return run


def _distinct_rows(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows in rising order, each once, with the sum of its counts."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    starts = np.flatnonzero(reduce(np.logical_or, (np.diff(c, prepend=c[:1] - 1) != 0 for c in columns)))
    return [c[starts] for c in columns], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def _deal_suffixes(bits: int):
    """The suffixes of a block that start with two frequent words, each once, dealt to the groups of their prefixes."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        words = unpack(row["words"], np.uint64)
        numbers = np.zeros(len(words), dtype=np.int64)
        numbers[np.argsort(words)] = merged([unpack(a["numbers"], np.int64) for a in sorted(answers.to_pylist(), key=lambda a: a["owner"])])
        here = numbers[unpack(row["places"], np.uint32)]
        lengths = unpack(row["pieces"], np.uint32).astype(np.int64)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(here))
        columns = [here]
        for i in range(1, MAX_WORDS):
            following = np.r_[here[i:], np.zeros(min(i, len(here)), dtype=np.int64)]
            columns.append(np.where((left > i) & (columns[-1] > 0), following, 0))
        starts = np.flatnonzero(columns[1] > 0)
        prefix, open_ = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
        columns = [c[starts] for c in columns]
        for c in columns:
            prefix = np.where(open_, mix(prefix * np.uint64(3) + c.astype(np.uint64)), prefix)
            open_ &= c & 1 == 1
        group = (prefix >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(starts), dtype=np.int64)
        (group, *columns), counts = _distinct_rows([group, *columns], np.ones(len(starts), dtype=np.int64))
        edges = np.flatnonzero(np.diff(group, prepend=-1))
        shares = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(group)], strict=True)]
        made = {"group": pa.array(group[edges])}
        for name, values in zip([*PLACES, "counts"], [*columns, counts], strict=True):
            made[name] = pa.array([pack(values[s]) for s in shares], pa.binary())
        return pa.table(made)

    return run


def _count_phrases(min_count: int):
    """Build the subtree of one group and give its phrases of two words and more.

    Phrases of very frequent words alone may have suffixes in other groups: they are
    marked as partial and not yet held against ``min_count``.
    """

    def run(table: pa.Table) -> pa.Table:
        columns = [merged([unpack(x, np.int64) for x in table.column(c)], np.int64) for c in PLACES]
        leaves, totals = _distinct_rows(columns, merged([unpack(x, np.int64) for x in table.column("counts")], np.int64))
        found = []
        changed = np.diff(leaves[0], prepend=-1) != 0
        heavy = leaves[0] & 1 == 1
        for depth in range(1, MAX_WORDS):
            changed |= np.diff(leaves[depth], prepend=-1) != 0
            heavy &= leaves[depth] & 1 == 1
            starts = np.flatnonzero(changed)
            sums = np.add.reduceat(totals, starts)
            keep = (leaves[depth][starts] > 0) & ((sums >= min_count) | heavy[starts])
            at = starts[keep]
            none = np.zeros(len(at), dtype=np.int64)
            found.append([*(leaves[i][at] if i <= depth else none for i in range(MAX_WORDS)), sums[keep], heavy[at]])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=[*PLACES, "count", "partial"])

    return run


def _words(first: int, last: int) -> Column:
    """A struct like ``PLACES`` of the words ``first`` to ``last - 1`` of a phrase."""
    moved = [F.col(PLACES[first + i]) if first + i < last else F.lit(0).cast("long") for i in range(MAX_WORDS)]
    return F.struct(*[word.alias(place) for word, place in zip(moved, PLACES, strict=True)])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words, frequent phrases of one to ``MAX_WORDS`` words, and the number of words of each language.

    Words are ``number, lang, word``; phrases hold word numbers in ``w1`` to ``w4``
    (0 after the last) and their ``count``.
    """
    rows = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    layout = "block long, n_words long, pieces binary, places binary, words binary, langs array<string>, lang binary, lengths binary, letters binary"
    blocks = set_aside(map_batches(rows, _read_blocks, layout), "blocks")
    bits = owner_bits(blocks.agg(F.sum("n_words")).first()[0] or 0)
    asked = blocks.drop("pieces").mapInArrow(_ask(bits), "owner long, block long, words binary, counts binary, langs array<string>, lang binary, lengths binary, letters binary")
    layout = "owner long, block long, numbers binary, number long, lang string, word string, count long"
    known = set_aside(asked.groupBy("owner").applyInArrow(_number_frequent(bits, min_count, OWNER_ENTRIES // 2), layout), "words")

    replies = known.where(F.col("block").isNotNull()).select("owner", "block", "numbers")
    layout = ", ".join(["group long", *(f"{c} binary" for c in [*PLACES, "counts"])])
    suffixes = blocks.select("block", "pieces", "places", "words").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_deal_suffixes(bits), layout)
    layout = ", ".join([*(f"{c} long" for c in PLACES), "count long, partial boolean"])
    counted = set_aside(suffixes.groupBy("group").applyInArrow(_count_phrases(min_count), layout), "phrases")
    whole = counted.where(~F.col("partial")).drop("partial")
    added = counted.where("partial").groupBy(*PLACES).agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    words = known.where(F.col("number").isNotNull()).select("number", "lang", "word", "count")
    single = words.select(F.col("number").alias("w1"), *[F.lit(0).cast("long").alias(p) for p in PLACES[1:]], "count")
    sizes = known.where(F.col("lang").isNotNull() & F.col("number").isNull()).groupBy("lang").agg(F.sum("count").alias("n"))
    return words.drop("count"), single.unionByName(whole).unionByName(added), sizes


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Returns ``lang,
    rank, phrase, a, l, r, n, score``: a phrase that occurs ``a`` times is cut where
    that gives the lowest score, two million times ``a / (l + r)`` rounded down, with ``l``
    and ``r`` the counts of both parts; ``n`` counts the language's words.  Phrases that
    mostly stand inside a longer frequent one are left out.  NULL and empty texts hold
    no word, a NULL language is ``und``, and repeated rows count each time.
    """
    words, counts, sizes = phrase_counts(docs, min_count)
    length = sum((F.col(p) > 0).cast("int") for p in PLACES)
    phrases = counts.where(F.col("w2") > 0).withColumn("length", length)

    # For each phrase inside longer ones, the count of the most frequent of them.
    pairs, triples = [_words(i, i + 2) for i in range(3)], [_words(i, i + 3) for i in range(2)]
    inner = F.when(F.col("length") == 3, F.array(*pairs[:2])).when(F.col("length") == 4, F.array(*pairs, *triples))
    holders = phrases.select(F.explode(inner).alias("inner"), "count").groupBy("inner").agg(F.max("count").alias("held")).select("inner.*", "held")
    apart = phrases.join(holders, PLACES, "left").where(F.coalesce(F.col("held") * 100 < F.col("count") * CONTAINED_PERCENT, F.lit(True)))

    cuts = [F.struct(F.lit(k).alias("k"), _words(0, k).alias("left"), _words(k, MAX_WORDS).alias("right")) for k in range(1, MAX_WORDS)]
    cut = apart.select(*PLACES, "count", F.inline(F.slice(F.array(*cuts), F.lit(1), F.col("length") - 1)))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select(F.struct(*PLACES).alias(side), F.col("count").alias(name))
        cut = cut.join(part, side).drop(side)
    score = F.expr("cast(count as decimal(20, 0)) * 2000000 div (l + r)").cast("long")
    scored = cut.groupBy(*PLACES, "count").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(*PLACES, F.col("count").alias("a"), "cut.score", "cut.l", "cut.r")

    scored = scored.join(words.select(F.col("number").alias("w1"), "lang", F.col("word").alias("phrase")), "w1")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top)
    for place in PLACES[1:]:
        best = best.join(words.select(F.col("number").alias(place), F.col("word").alias("next")), place, "left")
        best = best.withColumn("phrase", F.concat_ws(" ", "phrase", "next")).drop("next")
    ranked = best.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
