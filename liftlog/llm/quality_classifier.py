"""Quality classifier: a support vector machine on naive Bayes features.

A document is the set of its byte n-grams.  Each n-gram counts with the log
ratio of its frequencies in good and bad training documents, and a linear
hinge-loss model is fitted on these scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.llm.batches import add_columns, encoded, text_slices
from liftlog.llm.linear_svm import fit_hinge, fit_probability, probability

# Training documents per class, at most.
TRAINING_ROWS = 3_000
SIZES = (2, 3)
WIDTH = 1 << 18
_SHIFT = np.uint32(32 - 18)


def ngrams(text: bytes, seen: np.ndarray) -> np.ndarray:
    """Distinct hashed byte n-grams of a text, in order; ``seen`` is a cleared scratch array of ``WIDTH`` flags."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    for size in SIZES:
        code = np.full(max(len(data) - size + 1, 0), size, dtype=np.uint32)
        for i in range(size):
            code = code * np.uint32(256) + data[i : i + len(code)]
        seen[(code * np.uint32(2654435761)) >> _SHIFT] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class QualityModel:
    """``weights`` of the n-grams (the log-count ratios are already in them), and the logistic curve."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.weights[-1])


def fit_quality(sample: DataFrame) -> QualityModel:
    """Train on the ``text`` and ``label`` of a bounded sample; a quarter of it sets the probabilities.

    Without examples of both classes every score is the share of good examples
    (one half if there are none).
    """

    def run(batches):
        seen = np.zeros(WIDTH, dtype=bool)
        for batch in text_slices(batches):
            found = [ngrams(t, seen) for t in encoded(batch.column("text"))]
            yield batch, [pa.array(found, pa.list_(pa.int32()))]

    rows = add_columns(sample, "found array<int>", run).select("label", "found").toPandas()
    labels = rows["label"].to_numpy(dtype=np.int64)
    found = [np.asarray(x, dtype=np.int64) for x in rows["found"]]
    order = np.random.default_rng(0).permutation(len(labels))
    test, learn = order[: len(order) // 4], order[len(order) // 4 :]
    if len(set(labels[learn])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(WIDTH + 1), 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, WIDTH))
    for i in learn:
        counts[labels[i], found[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [(found[i], ratio[found[i]] / np.sqrt(max(len(found[i]), 1))) for i in learn]
    weights = fit_hinge(scaled, labels[learn], WIDTH)
    weights[:-1] *= ratio
    model = QualityModel(weights.astype(np.float32), 1.0, 0.0)
    test = test if len(set(labels[test])) == 2 else order
    model.slope, model.offset = fit_probability(np.array([model.margin(found[i]) for i in test]), labels[test])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.  NULL counts as the empty text, scored by the bias."""

    def run(batches):
        seen = np.zeros(WIDTH, dtype=bool)
        for batch in text_slices(batches):
            margins = np.array([model.margin(ngrams(t, seen)) for t in encoded(batch.column("text"))])
            yield batch, [pa.array(probability(margins, model.slope, model.offset), pa.float64())]

    return add_columns(docs, "score double", run)
