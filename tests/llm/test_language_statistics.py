"""Collocations, backoff language model and whitening against brute force, on small data made up for the test (odd rows included)."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlog.llm import collocations, contour_eigen, katz_backoff, whitening, word_blocks

SPACE = r"[^\x20\x09-\x0D]+"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Id, text and language; phrases recur often enough to be candidates."""
    rng = random.Random(11)
    common = ["the", "of", "New", "york", "city", "hall", "é", "日本", "x.y", "a,b"]
    rare = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n\t", "...", "A B"]
    for _ in range(400):
        words = [rng.choice(common) if rng.random() < 0.8 else rng.choice(rare) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            words += ["New", "York", "city", "hall"]
        texts.append(rng.choice([" ", "\t", "\n "]).join(words))
    texts += [texts[20]] * 40
    return [(i, t, rng.choice(["en", "de", None, "und"])) for i, t in enumerate(texts)]


def _collocations(rows, top, least):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        found = []
        for p, a in phrases.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [None, 500])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, entries):
    if entries:  # many small groups, and words too frequent for one
        monkeypatch.setattr(word_blocks, "OWNER_ENTRIES", entries)
        monkeypatch.setattr(collocations, "OWNER_ENTRIES", entries)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, count int").repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(docs, top=12).collect())
    assert found == _collocations(rows, 12, collocations.MIN_COUNT) and len(found) > 12


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0


class _Model:
    """The same model by the definition, with every probability worked out from all counts."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [Counter() for _ in range(order + 1)]
        for tokens in texts:
            for n in range(1, order + 1):
                self.counts[n].update(tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1))
        levels = [[sum(c == r for c in level.values()) for r in range(1, 7)] for level in self.counts[1:]]
        self.discounts = [None, *map(katz_backoff.Discounts.good_turing, levels)]
        self.total = sum(self.counts[1].values())

    def kept(self, gram):
        return float(self.discounts[len(gram)].kept(np.array(self.counts[len(gram)][gram])))

    def probability(self, word, context):
        gram = (*context, word)
        if not context:
            return self.kept(gram) / self.total if self.counts[1][gram] else 1 - sum(map(self.kept, self.counts[1])) / self.total
        times = self.counts[len(context)][context]
        if not times:
            return self.probability(word, context[1:])
        if self.counts[len(gram)][gram]:
            return self.kept(gram) / times
        followers = [g for g in self.counts[len(gram)] if g[:-1] == context]
        left = 1 - sum(map(self.kept, followers)) / times
        return left / (1 - sum(self.probability(g[-1], context[1:]) for g in followers)) * self.probability(word, context[1:])

    def score(self, tokens):
        return sum(math.log10(self.probability(t, tuple(tokens[max(0, i - self.order + 1) : i]))) for i, t in enumerate(tokens))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_its_definition(spark, rows, monkeypatch, order):
    monkeypatch.setattr(word_blocks, "OWNER_ENTRIES", 300)
    rows = [(i, t, None if i == 9 else i % 7 != 2) for i, t, _ in rows[:90]]
    rows += [rows[30], (None, "new unseen words", False)]
    tokens = [[*re.findall(SPACE, _lower(t)), ""] for _, t, _ in rows]
    model = _Model([t for t, r in zip(tokens, rows, strict=True) if r[2]], order)
    for context in [(), ("the",), ("new", "york"), ("unseen", "the")]:
        context = context[-(order - 1) :] if order > 1 else ()
        words = [g[0] for g in model.counts[1]]
        assert sum(model.probability(w, context) for w in [*words, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(4)
    found = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in katz_backoff.score_texts(docs, F.col("learn"), order).collect())
    single, total = model.counts[1], model.total
    expected = [
        (r[0] or -1, len(t), sum((w,) in single for w in t), sum(math.log10((single[(w,)] + 1) / (total + len(single) + 1)) for w in t), model.score(t))
        for r, t in zip(rows, tokens, strict=True)
    ]
    for got, want in zip(found, sorted(expected), strict=True):
        assert got == pytest.approx(want)


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = katz_backoff.score_texts(docs, F.lit(False)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in found) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert katz_backoff.score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("values", [[9, 8, 7.5, 3, 2, 1, 0.5], [5, 5, 5, 5, 1, 1, 1], [3, 0, 0, 0, 0, 0, 0], [0] * 7, [4, 4, 4, 4, 4, 4, 4]])
def test_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((7, 7)))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = contour_eigen.leading_eigenpairs(matrix, 3)
    assert found == pytest.approx([v for v in values[:3] if v])
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)))
    assert matrix @ vectors == pytest.approx(vectors * found)


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    good += good[:5] * 20
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "kept") for i, v in enumerate([*good, *odd])], "vec_id long, embedding array<float>, whitened string").repartition(3)
    df = df.withColumn("my col", F.col("whitened"))
    model = whitening.fit_whitening(df, components=4)
    found = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    steps = np.floor(64 * np.array(good)).astype(np.int64) + whitening.OFFSET
    distinct = np.unique(steps, axis=0)
    sums, n = distinct.sum(axis=0), len(distinct)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (steps - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == len(good) and model.n == n and model.identity_error < 1e-9
    for i, row in enumerate(steps):
        assert np.abs(found[i]["whitened"]) == pytest.approx(np.abs(expected[i]), abs=1e-8)
        assert int(found[i]["deviation"]) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True))
        assert found[i]["my col"] == "kept"


def test_whitening_without_spread(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert len(whitening.fit_whitening(same).variances) == 0
    assert whitening.fit_whitening(same.limit(0)) is None
    assert whitening.whiten(same, None).count() == 0
