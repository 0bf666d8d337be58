"""Katz backoff language model: log probabilities of texts from discounted n-gram counts.

The model learns from the texts marked for it and scores all of them.  Counts of up
to five occurrences are discounted by Good-Turing's estimate; higher ones lose as
much as a count of five does, so that something is left for unseen words after every
context.  What a context's followers lose goes to the words not seen after it, in
proportion to their probability after the context without its first word.  Together
with one class for all unknown words, the probabilities after any context add up to one.

Counts and backoff weights are tables spread by hash, as large as the corpus makes
them.  Every text ends with an end token.  The first words of a text have shorter contexts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from liftlog.llm.batches import map_batches
from liftlog.llm.storage import set_aside
from liftlog.llm.word_blocks import gathered, longer_keys, merged, number_words, owner_bits, owners, pack, pack_sorted, unpack, unpack_sorted, words_of

# Counts up to this one have a Good-Turing discount of their own.
DISCOUNTED = 5
END = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Discounts:
    """How many occurrences each count loses, from the numbers of n-grams seen once, twice, ..."""

    losses: np.ndarray

    @classmethod
    def good_turing(cls, seen: list[int]) -> Discounts:
        """``seen[r - 1]`` n-grams occur ``r`` times, for ``r`` up to ``DISCOUNTED + 1``.

        Where the estimate is not between 0 and ``r`` (few or odd counts), the
        loss is that of absolute discounting, or a half without n-grams seen once or twice.
        """
        once, twice = seen[:2]
        plain = once / (once + 2 * twice) if once and twice else 0.5
        losses = [0.0]
        for r in range(1, DISCOUNTED + 1):
            kept = (r + 1) * seen[r] / seen[r - 1] if seen[r - 1] else 0
            losses.append(r - kept if 0 < kept < r else plain)
        return cls(np.array(losses))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.losses[np.minimum(counts, DISCOUNTED)]


def _read_blocks(batches):
    """One row a block: its texts' keys, roles and token numbers, and its distinct tokens."""
    for number, rows, texts in gathered(batches):
        words, hashes = words_of([t.lower() for t in texts])
        sizes = np.diff(words.first) + 1
        tokens = np.full(int(sizes.sum()), END)
        tokens[np.arange(len(hashes)) + words.text] = hashes
        distinct, _, numbers = number_words(tokens)
        yield pa.RecordBatch.from_pydict(
            {
                "block": [number],
                "n_tokens": [len(tokens)],
                "doc_id": pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                "learn": [rows.column("learn").to_pylist()],
                "sizes": [pack(sizes)],
                "words": [pack(distinct)],
                "tokens": [pack(numbers)],
            }
        )


class _Block:
    """A block's tokens, with the keys and counts of the n-grams that end at each."""

    def __init__(self, row):
        self.number = row["block"].as_py()
        self.sizes = unpack(row["sizes"], np.int64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.text)) - starts[self.text]
        self.learn = np.array(row["learn"].as_py(), dtype=bool)
        self.hashes = unpack(row["words"], np.uint64)[unpack(row["tokens"], np.uint32)]

    def levels(self, order: int):
        """For each length of n-grams: places where one ends, the distinct keys, and which of them each place has."""
        keys = self.hashes
        for length in range(1, order + 1):
            if length > 1:
                keys = longer_keys(keys, self.hashes, self.place >= length - 1)
            at = np.flatnonzero(self.place >= length - 1)
            yield length, at, keys, *np.unique(keys[at], return_inverse=True)


def _rows(table) -> list[dict]:
    return [{n: c[i] for n, c in zip(table.schema.names, table.columns, strict=True)} for i in range(table.num_rows)]


def _ask(order: int, bits: int):
    """Each block's n-grams for their owners: twice the count in learned texts, plus one where another text has the n-gram too."""

    def run(batches):
        for batch in batches:
            for row in _rows(batch):
                block = _Block(row)
                learn = block.learn[block.text]
                for length, at, _, distinct, which in block.levels(order):
                    counts = np.bincount(which, weights=learn[at], minlength=len(distinct)).astype(np.uint32) * np.uint32(2)
                    counts[which[~learn[at]]] |= np.uint32(1)
                    shares = list(owners(distinct, bits))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "length": pa.array([length] * len(shares), pa.int32()),
                            "owner": pa.array([o for o, _ in shares], pa.int64()),
                            "block": pa.array([block.number] * len(shares), pa.int64()),
                            "keys": pa.array([pack_sorted(distinct[s]) for _, s in shares], pa.binary()),
                            "counts": pa.array([pack(counts[s]) for _, s in shares], pa.binary()),
                        }
                    )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Total counts of one owner's n-grams for every block that asked.

    An answer is four times the count, plus two where a text outside the learned ones
    has the n-gram, plus one in the first block that has it.
    One more row tells how many n-grams were seen once, twice, ..., how many in all, and their occurrences.
    """
    keys = [unpack_sorted(k) for k in table.column("keys")]
    counts = merged([unpack(c, np.uint32) for c in table.column("counts")], np.uint32)
    ends = np.cumsum([len(k) for k in keys])
    _, first, which = np.unique(merged(keys), return_index=True, return_inverse=True)
    totals = np.bincount(which, weights=counts >> np.uint32(1)).astype(np.uint64)
    scored = np.bincount(which, weights=counts & np.uint32(1)) > 0
    answers = (totals * np.uint64(4) + scored * np.uint64(2))[which]
    answers[first] += np.uint64(1)
    seen = np.bincount(np.minimum(totals, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    numbers = [*seen.tolist(), int((totals > 0).sum()), int(totals.sum())]
    size = table.num_rows
    return pa.table(
        {
            "length": pa.array([table.column("length")[0].as_py()] * (size + 1), pa.int32()),
            "owner": pa.array([table.column("owner")[0].as_py()] * (size + 1), pa.int64()),
            "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
            "answers": pa.array([*(pack(a) for a in np.split(answers, ends[:-1])), None], pa.binary()),
            "numbers": pa.array([*[None] * size, numbers], pa.list_(pa.int64())),
        }
    )


def _unknown_share(discounts: Discounts, numbers: list[int]) -> float:
    """What single words lose together, as a share of all tokens: the probability of an unknown word."""
    *seen, distinct, tokens = numbers
    if not tokens:
        return 1.0
    rare = seen[:DISCOUNTED]
    return float(np.dot(rare, discounts.losses[1:]) + (distinct - sum(rare)) * discounts.losses[-1]) / tokens


def _score(numbers: list[list[int]], schema: pa.Schema):
    """Scores of a block's texts as far as they need no backoff weight, the contexts whose weights are missing, and what the block adds to all weights."""
    discounts = [Discounts.good_turing(n[: DISCOUNTED + 1]) for n in numbers]
    distinct_words, corpus = numbers[0][-2:]
    unknown = _unknown_share(discounts[0], numbers[0])

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = _rows(blocks)[0]
        block = _Block(row)
        found: dict[int, list[np.ndarray]] = {}
        for answer in sorted(_rows(answers), key=lambda r: r["owner"].as_py()):
            found.setdefault(answer["length"].as_py(), []).append(unpack(answer["answers"], np.uint64))
        texts, size = len(block.sizes), len(block.text)
        out = []
        for length, at, keys, distinct, which in block.levels(len(numbers)):
            answer = merged(found.get(length, []))
            totals = (answer >> np.uint64(2)).astype(np.int64)
            counts = np.zeros(size, dtype=np.int64)
            counts[at] = totals[which]
            kept = discounts[length - 1].kept(counts)
            known = counts > 0
            if length == 1:
                share = np.where(known, kept / max(corpus, 1), unknown)
                score = np.log10(share)
                base = np.log10((counts + 1) / (corpus + distinct_words + 1))
                n_known = np.bincount(block.text[known], minlength=texts)
            else:
                context = np.zeros(size, dtype=np.int64)
                context[at] = shorter_counts[at - 1]
                # The first block that has an n-gram reports to its context what the n-gram takes, and what it would have without the context's first word.
                # Only contexts that another text has can lack a follower there.
                place = np.zeros(len(distinct), dtype=np.int64)
                place[which] = at
                told = place[(answer & np.uint64(1)).astype(bool) & (totals > 0)]
                told = told[shorter_scored[told - 1]]
                contexts, whose = np.unique(shorter_keys[told - 1], return_inverse=True)
                sums = {name: np.bincount(whose, weights=x[told], minlength=len(contexts)) for name, x in (("total", counts), ("lost", counts - kept), ("lower", share))}
                out.append({"length": np.full(len(contexts), length), "context": contexts.view(np.int64), **sums})
                gaps = np.flatnonzero((context > 0) & ~known)
                out.append({"block": np.full(len(gaps), block.number), "place": block.text[gaps], "length": np.full(len(gaps), length), "context": shorter_keys[gaps - 1].view(np.int64)})
                share = np.where(known, kept / np.maximum(context, 1), 0.0)
                score[known] = np.log10(share[known])
            scored = np.zeros(size, dtype=bool)
            scored[at] = (answer[which] & np.uint64(2)).astype(bool)
            shorter_counts, shorter_keys, shorter_scored = counts, keys, scored
        out.append(
            {
                "block": np.full(texts, block.number),
                "place": np.arange(texts),
                "doc_id": row["doc_id"].values,
                "n_tokens": block.sizes,
                "n_known": n_known,
                "base_score": np.bincount(block.text, weights=base, minlength=texts),
                "score": np.bincount(block.text, weights=score, minlength=texts),
            }
        )
        parts = []
        for made in out:
            rows = len(next(iter(made.values())))
            parts.append(pa.table([pa.array(made[f.name], f.type) if f.name in made else pa.nulls(rows, f.type) for f in schema], schema=schema))
        return pa.concat_tables(parts)

    return run


def score_texts(docs: DataFrame, learn: Column, order: int = 3) -> DataFrame:
    """Log probability (base 10) of every text under a model of ``order``-word sequences, learned from the texts where ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns, for
    each row, ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    were learned), ``train_tokens``, ``base_score`` (single words, one added to every
    count) and ``score``.  A-Z are lower-cased.  NULL texts count as empty, where
    ``learn`` is NULL nothing is learned, and repeated rows are scored (and learned)
    once each.  Without any text to learn from, all tokens are the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    key = docs.schema["doc_id"].dataType
    key_type = to_arrow_type(key)
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    layout = f"block long, n_tokens long, doc_id array<{key.simpleString()}>, learn array<boolean>, sizes binary, words binary, tokens binary"
    blocks = set_aside(map_batches(rows, _read_blocks, layout), "blocks")
    bits = owner_bits(blocks.agg(F.sum("n_tokens")).first()[0] or 0)
    asked = blocks.mapInArrow(_ask(order, bits), "length int, owner long, block long, keys binary, counts binary")
    answers = set_aside(asked.groupBy("length", "owner").applyInArrow(_answer, "length int, owner long, block long, answers binary, numbers array<long>"), "counts")
    sums = answers.select("length", F.posexplode("numbers").alias("place", "number")).groupBy("length", "place").agg(F.sum("number")).orderBy("length", "place").collect()
    numbers = [[r[2] for r in sums if r["length"] == n] or [0] * (DISCOUNTED + 3) for n in range(1, order + 1)]

    schema = pa.schema(
        [("block", pa.int64()), ("place", pa.int64()), ("doc_id", key_type), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
        + [("base_score", pa.float64()), ("score", pa.float64()), ("length", pa.int64()), ("context", pa.int64())]
        + [("total", pa.float64()), ("lost", pa.float64()), ("lower", pa.float64())]
    )
    replies = answers.where(F.col("block").isNotNull()).select("block", "length", "owner", "answers")
    parts = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_score(numbers, schema), from_arrow_schema(schema))
    parts = set_aside(parts, "scores", compression="zstd")
    weights = parts.where(F.col("total").isNotNull()).groupBy("length", "context").agg(F.log10(F.sum("lost") / F.sum("total") / (1 - F.sum("lower"))).alias("weight"))
    gaps = parts.where(F.col("context").isNotNull() & F.col("total").isNull()).select("block", "place", "length", "context")
    gaps = gaps.join(weights, ["length", "context"]).groupBy("block", "place").agg(F.sum("weight").alias("backoff"))
    texts = parts.where(F.col("n_tokens").isNotNull()).drop("length", "context", "total", "lost", "lower")
    return texts.join(gaps, ["block", "place"], "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(numbers[0][-1]).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score")
    )
