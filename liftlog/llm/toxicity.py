"""Toxicity classifier: a string-kernel support vector machine.

The kernel compares short stretches of a word by the letter triples they have in
common as subsequences.  Letters between those of a triple only lower its weight,
so an insult is still recognised with letters or signs put in, or as a stem with
another ending.  Nyström landmarks turn the kernel into plain features.  Labels
are given per document: in a toxic one, the words that most set toxic documents
apart carry the label, in a clean one every word is clean.  A document is judged
by its few most toxic words.

a-z have a code each and all other letters, accented ones too, share 36 codes.  That
tells the letters of an alphabet apart; in scripts of thousands of characters, several
look the same to the kernel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.llm.batches import add_columns, text_slices
from liftlog.llm.linear_svm import fit_hinge, fit_probability, probability

# Training documents per class, at most.
TRAINING_ROWS = 2_000
# Probabilities need this many toxic documents that were not trained on; with fewer, all of the sample sets them.
ENOUGH_TOXIC = 50
LANDMARKS = 192
# A stretch is the triples that begin at four neighbouring letters and span six letters at most.
STARTS, SPAN, DECAY = 4, 6, 0.7
ROUNDS = 3
# So many of a document's most toxic words decide.
TOP_WORDS = 3
# Letters are a sign of toxic documents if chance would spread them so with less than this probability.
CHANCE = 0.001
_PAIRS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_GAP = np.array([DECAY ** (b - 2) for _, b in _PAIRS], dtype=np.float32)
# Letter codes have six bits, triples three codes.
_BITS = 6
_WIDTH = 1 << 3 * _BITS


def _letter_codes() -> np.ndarray:
    """1-26 for a-z, 27-62 for other letters, 0 for white space, 255 for the rest; upper case counts as lower case."""
    codes = np.full(0x2000, 255, dtype=np.uint8)
    for i in range(len(codes)):
        small = chr(i).lower()[0]
        if "a" <= small <= "z":
            codes[i] = ord(small) - 96
        elif small.isalpha():
            codes[i] = 27 + ord(small) % 36
        elif small.isspace():
            codes[i] = 0
    return codes


_CODES = _letter_codes()
_WORD_START = 63


def letters(text: str) -> np.ndarray:
    """Letter codes of a text with 0 between words and a mark before each word's first letter; signs and digits inside words are dropped.

    Single letters in a row, as in a word spelled with gaps, count as one word.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 27 + points % 36).astype(np.uint8)
    codes = np.concatenate([[0], codes[codes != 255], [0, 0, 0]]).astype(np.uint8)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    alone = np.zeros(len(codes), dtype=bool)
    alone[1:-1] = (codes[1:-1] > 0) & (codes[:-2] == 0) & (codes[2:] == 0)
    between = np.zeros(len(codes), dtype=bool)
    between[1:-1] = alone[:-2] & alone[2:]
    codes = codes[~between]
    codes = np.insert(codes, np.flatnonzero((codes[1:] > 0) & (codes[:-1] == 0)) + 1, _WORD_START)
    return np.concatenate([codes, np.zeros(SPAN + STARTS, dtype=np.uint8)])


def triples(codes: np.ndarray) -> np.ndarray:
    """For each letter, the numbers of the triples that begin there; 0 where one would leave the word."""
    n = max(len(codes) - SPAN, 0)
    reach = np.ones(n, dtype=bool)
    wide = codes.astype(np.int32)
    inside = [reach := reach & (codes[i : i + n] > 0) for i in range(SPAN)]
    return np.stack([np.where(inside[b], (wide[:n] << 2 * _BITS) + (wide[a : a + n] << _BITS) + wide[b : b + n], 0) for a, b in _PAIRS], axis=1)


def stretch_scores(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of ``table`` over the triples of the stretch that begins at each letter."""
    n = max(len(codes) - SPAN, 0)
    wide = codes.astype(np.int32)
    single = np.zeros(n, dtype=np.float32)
    inside = codes[:n] > 0
    done = 1
    for (a, b), gap in zip(_PAIRS, _GAP, strict=True):
        while done <= b:
            inside = inside & (codes[done : done + n] > 0)
            done += 1
        at = (wide[:n] << 2 * _BITS) + (wide[a : a + n] << _BITS) + wide[b : b + n]
        single += table[at * inside] * gap
    # A stretch ends with its word: later starts count only while no white space lies between.
    total, inside = single.copy(), codes[:n] > 0
    for i in range(1, STARTS):
        inside = inside[: n - i] & (codes[i:n] > 0)
        total[: n - i] += single[i:] * inside
    return total


def worst_words(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the ``TOP_WORDS`` most toxic words, highest first, and where their worst stretches begin.

    A word scores as its most toxic stretch, and no less than 0; missing words score 0.
    """
    scores = stretch_scores(codes, table)
    starts = np.flatnonzero(codes[: len(scores)] == _WORD_START)
    best, at = np.zeros(TOP_WORDS), np.zeros(TOP_WORDS, dtype=np.int64)
    if len(starts):
        words = np.maximum.reduceat(scores, starts)
        top = np.argsort(-words, kind="stable")[:TOP_WORDS] if len(words) < 64 else np.argpartition(-words, TOP_WORDS)[:TOP_WORDS]
        top = top[np.argsort(-words[top], kind="stable")]
        best[: len(top)] = np.maximum(words[top], 0)
        ends = np.append(starts[1:], len(scores))
        at[: len(top)] = [starts[i] + int(scores[starts[i] : ends[i]].argmax()) for i in top]
    return best, at


@dataclass
class ToxicityModel:
    """Weight of every letter triple (landmarks and machine folded into one table), then of the worst words."""

    table: np.ndarray
    word_weights: np.ndarray
    slope: float
    offset: float

    def margin(self, codes: np.ndarray) -> float:
        return float(worst_words(codes, self.table)[0] @ self.word_weights[:-1] + self.word_weights[-1])


def _stretch(codes: np.ndarray, at: int) -> np.ndarray:
    """Triple numbers of the stretch that begins at ``at``, flat."""
    part = codes[at : at + STARTS + SPAN]
    found = triples(np.append(part, np.zeros(STARTS + SPAN - len(part), dtype=np.uint8)))[:STARTS]
    for i in range(1, STARTS):
        if part[i : i + 1].sum() == 0:
            found[i:] = 0
            break
    return found.ravel()


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hashed runs of five letters (or the mark and four, or the mark and a whole shorter word) that begin at each position; 0 where one would leave the word."""
    n = len(codes) - 4
    code, inside = np.zeros(n, dtype=np.uint32), np.ones(n, dtype=bool)
    for i in range(5):
        inside = inside & (codes[i : i + n] > 0)
        code = (code << np.uint32(_BITS)) + codes[i : i + n] * inside
    return np.where(inside | (codes[:n] == _WORD_START), (code * np.uint32(2654435761)) >> np.uint32(12), 0)


def _chance(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """At most so likely are letters to fall on so many toxic and so few clean documents if they have nothing to do with the label (Chernoff's bound)."""
    held = np.maximum(toxic + clean, 1e-9)
    part = all_toxic / (all_toxic + all_clean)
    surprise = toxic * np.log(np.maximum(toxic, 1e-9) / (held * part)) + clean * np.log(np.maximum(clean, 1e-9) / (held * (1 - part)))
    return np.exp(-surprise)


def _witnesses(toxic: list[np.ndarray], clean: list[np.ndarray]) -> list[np.ndarray]:
    """From each toxic document, the stretches that most set toxic documents apart, from different words."""
    share = np.zeros((2, 1 << 20), dtype=np.float32)
    for kind, docs in enumerate((clean, toxic)):
        for codes in docs:
            share[kind][np.unique(_grams(codes))] += 1 / len(docs)
    # Letters that a few toxic documents share by chance, as copies do, are no sign of anything.
    usual = (share[1] * len(toxic) < 2.5) | (share[0] > 0.25 * share[1]) | (_chance(share[1] * len(toxic), share[0] * len(clean), len(toxic), len(clean)) > CHANCE)
    apart = np.where(usual, 0, (share[1] - share[0]) / np.sqrt(share[1] + share[0] + 1e-9))
    apart[0] = 0
    found = []
    for codes in toxic:
        value = apart[_grams(codes)]
        starts = np.flatnonzero(codes[: len(value)] == _WORD_START)
        if len(starts):
            words = np.maximum.reduceat(value, starts)
            for i in np.argsort(-words, kind="stable")[:TOP_WORDS]:
                if words[i] > 0.5 * words.max():
                    end = starts[i + 1] if i + 1 < len(starts) else len(value)
                    found.append(_stretch(codes, starts[i] + int(value[starts[i] : end].argmax())))
    return found


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on the ``text`` and ``label`` of a bounded sample, a quarter of which only sets the probabilities.

    Without examples of both classes every score is the share of toxic examples
    (one half if there are none).
    """
    rows = sample.toPandas()
    labels = rows["label"].to_numpy(dtype=np.int64)
    order = np.random.default_rng(0).permutation(len(labels))
    codes = [letters(rows["text"].iloc[i] or "") for i in order]
    labels = labels[order]
    cut = len(labels) // 4
    toxic = [c for c, y in zip(codes[cut:], labels[cut:], strict=True) if y]
    clean = [c for c, y in zip(codes[cut:], labels[cut:], strict=True) if not y]
    witnesses = _witnesses(toxic, clean) if toxic and clean else []
    if not witnesses:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(_WIDTH, np.float32), np.zeros(TOP_WORDS + 1), 0.0, float(np.log(share / (1 - share))))

    rng = np.random.default_rng(1)
    negatives = [_stretch(c, int(rng.choice(np.flatnonzero(c)))) for c in clean for _ in range(4) if c.any()]
    table = None
    for _ in range(ROUNDS):
        if table is not None:
            # The clean stretches that look most toxic so far.
            negatives += [_stretch(c, int(at)) for c in clean for at in worst_words(c, table)[1][:1]]
        table = _fit_table(np.array(witnesses), np.array(negatives), rng)
    worst = np.array([worst_words(c, table)[0] for c in codes])
    model = ToxicityModel(table, fit_hinge(worst[cut:], labels[cut:], TOP_WORDS), 1.0, 0.0)
    test = slice(0, cut) if labels[:cut].sum() >= ENOUGH_TOXIC else slice(0, len(labels))
    model.slope, model.offset = fit_probability(worst[test] @ model.word_weights[:-1] + model.word_weights[-1], labels[test])
    return model


def _fit_table(positives: np.ndarray, negatives: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Nyström features of all stretches, a linear machine on them, and its weights folded back into the triples."""
    gaps = np.tile(_GAP, STARTS)
    # Only triples that occur get a column; 0, for none, is always the first.
    occurring = np.unique(np.append(np.concatenate([positives, negatives]), 0))
    positives, negatives = (np.searchsorted(occurring, x) for x in (positives, negatives))
    distinct = [np.unique(x, axis=0) for x in (positives, negatives)]
    marks = np.concatenate([x[rng.permutation(len(x))[:n]] for x, n in zip(distinct, (2 * LANDMARKS // 3, LANDMARKS // 3), strict=True)])
    dense = np.zeros((len(marks), len(occurring)), dtype=np.float32)
    for row, mark in zip(dense, marks, strict=True):
        np.add.at(row, mark, gaps)
    dense[:, 0] = 0
    between = dense @ dense.T
    values, vectors = np.linalg.eigh(between.astype(np.float64))
    used = values > 1e-6 * values[-1]
    root = (vectors[:, used] / np.sqrt(values[used])).astype(np.float32)
    projection = dense.T @ root
    everything = np.concatenate([positives, negatives])
    features = np.concatenate([np.einsum("ijk,j->ik", projection[part], gaps) for part in np.array_split(everything, max(1, len(everything) // 500))])
    labels = np.arange(len(everything)) < len(positives)
    weights = fit_hinge(features.astype(np.float64), labels, features.shape[1], cost=1.0, epochs=10)
    table = np.zeros(_WIDTH, dtype=np.float32)
    table[occurring] = projection @ weights[:-1]
    table[0] = 0
    return table


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.  NULL counts as the empty text."""

    def run(batches):
        for batch in text_slices(batches):
            margins = np.array([model.margin(letters(t or "")) for t in batch.column("text").to_pylist()])
            yield batch, [pa.array(probability(margins, model.slope, model.offset), pa.float64())]

    return add_columns(docs, "score double", run)
