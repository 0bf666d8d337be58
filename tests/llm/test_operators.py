"""Corpus operators against brute force, on small documents made up for the test (odd rows included)."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from liftlog.llm import (
    byte_bpe,
    license_scan,
    line_quality,
    quality_classifier,
    sharding,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    toxicity,
    weighted_minhash,
)
from liftlog.llm.fm_index import PassageIndex
from liftlog.llm.linear_svm import probability

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (0, 1, 3, 4, 60, 90, 120, 400, 5_000)]
    passage = " ".join(rng.choice(words) for _ in range(70))
    shared = [f"{prose[4]} {passage} {i}" for i in range(3)] + [f"{i} {passage}\n{prose[5]}" for i in range(3)]
    near = [prose[7], prose[7] + " end", prose[7]]
    return [None, "", " \n\t", "日本語 text x", *prose, *shared, *near]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    found = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "kept") for i, t in enumerate(texts)]
    return [*found, found[-1], found[-1], (None, texts[8], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_shards_are_even_and_gapless(docs, rows, nothing):
    placed = sharding.shuffle_into_shards(docs, 4, seed=3).collect()
    assert len(placed) == len(rows)
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_communication_matrix_keeps_both_totals():
    matrix = sharding.communication_matrix([10, 0, 7, 1], 5, seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 1]
    assert sorted(matrix.sum(axis=0).tolist()) == [3, 3, 4, 4, 4]


def test_line_filter_measures_and_rejects_boilerplate(spark, docs, rows, nothing):
    judged = line_quality.line_frequency_filter(docs).collect()
    assert len(judged) == len(rows)
    by_id = {r["doc_id"]: r for r in judged if r["doc_id"] is not None}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            words = _words(text)
            runs = Counter(zip(words, words[1:], words[2:]))
            covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
            assert (by_id[doc_id]["n_words"], by_id[doc_id]["n_repeat_words"]) == (len(words), len(covered))
    menu = "\n".join(f"menu entry {i} " + " ".join(f"m{i}w{j}" for j in range(10)) for i in range(8))
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(40)]
    pages = [(i, f"{menu}\n{t}" if i < 20 else t, "en", "host", "") for i, t in enumerate(own)]
    kept = {r["doc_id"]: r["kept"] for r in line_quality.line_frequency_filter(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert kept == {i: i >= 20 for i in range(40)}
    assert line_quality.line_frequency_filter(nothing).count() == 0


def test_repeated_lines_are_taken_out_of_large_hosts(spark):
    """A made-up notice in 12 of 200 pages of a host goes; short lines and lines of few pages stay."""
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(200)]
    notice, rare = "We use cookies  to improve this page", "a line that only ten pages of the host hold"
    texts = [f"{notice if i % 2 else notice.upper()}\nRead more\n{t}" if i < 12 else f"{rare}\n{t}" if i < 22 else t for i, t in enumerate(own)]
    pages = [(i, t, "en", "host", "") for i, t in enumerate(texts)] + [(200, f"{notice}\n{own[0]}", "en", "other", ""), (201, None, "en", "host", "")]
    found = {r["doc_id"]: r for r in line_quality.line_frequency_filter(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert {i: r["n_common_words"] for i, r in found.items()} == {i: 7 * (i < 12) for i in range(202)}
    assert {i: r["text"] for i, r in found.items()} == {i: f"Read more\n{own[i]}" if i < 12 else t for i, t, *_ in pages}


def test_fingerprints_estimate_generalised_jaccard(docs, rows, nothing):
    a, b = ([f"w{i}" for i in range(*r)] for r in ((0, 300), (100, 400)))
    many = weighted_minhash.signatures([" ".join(x).encode() for x in (a, b, b[::-1])])
    assert abs((many[0] == many[1]).mean() - 0.5) < 0.2 and (many[1] == many[2]).all()
    compared = weighted_minhash.compare_with_edits(docs).collect()
    assert len(compared) == len(rows)
    texts = {d: t or "" for d, t, *_ in rows if d is not None}
    for r in compared:
        d = r["doc_id"]
        if d is not None and 0 < d < max(texts):
            half = len(texts[d]) // 2
            edited = texts[d][: len(texts[d]) - half] + texts[d - 1][:half]
            assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert weighted_minhash.compare_with_edits(nothing).count() == 0
    assert weighted_minhash.fingerprint_documents(nothing).count() == 0


def test_token_ids_equal_a_reference_encoder_and_decode(docs, rows):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: i for i, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        assert r["ids"] == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    rng = random.Random(2)
    replay, split = byte_bpe.MergeReplay(vocabulary), byte_bpe.Splitter()
    for _ in range(500):
        text = "".join(rng.choice("aaab the'sß日  1²\n\t \x1c🙂") for _ in range(30))
        assert replay.encode([p.encode() for p in split(text)]).data.tolist() == reference.encode_ordinary(text)


def test_repeated_passages_go_from_later_documents(docs, rows, nothing):
    first = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, 1 << 62), 1 << 62 if doc_id is None else doc_id)
    cleaned = substring_dedup.remove_repeated_passages(docs).collect()
    assert len(cleaned) == len(rows) and any(r["n_removed"] for r in cleaned)
    given = {d: t for d, t, *_ in rows if d is not None}
    for r in cleaned:
        if r["doc_id"] is not None:
            words = _words(given[r["doc_id"]])
            gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < r["doc_id"] for k in range(50)}
            assert r["n_removed"] == len(gone)
            assert _words(r["text"]) == [w for i, w in enumerate(words) if i not in gone]
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_index_gives_matching_statistics_of_other_sequences():
    rng = np.random.default_rng(4)
    for size, letters in ((1, 2), (3, 3), (5, 2), (8, 4)):
        draw = lambda n: [rng.integers(1, letters + 1, rng.integers(1, 30)) for _ in range(n)]
        stored, streamed = draw(12), draw(9) + [np.array([letters + 1, 1, 1])]
        owners = rng.integers(0, 50, len(stored))
        index = PassageIndex(np.concatenate(stored), np.array([*map(len, stored)]), owners, size, letters + 1)
        length, owner = index.matches(np.concatenate(streamed), np.array([*map(len, streamed)]))
        having = {}
        for s, o in zip(stored, owners.tolist(), strict=True):
            for i in range(len(s)):
                for n in range(1, size + 1):
                    key = tuple(s[i : i + n].tolist())
                    having[key] = min(having.get(key, o), o)
        at = 0
        for s in streamed:
            for i in range(len(s)):
                want = max((n for n in range(1, min(size, len(s) - i) + 1) if tuple(s[i : i + n].tolist()) in having), default=0)
                assert length[at] == want
                assert owner[at] == (having[tuple(s[i : i + size].tolist())] if want == size else np.iinfo(np.int64).max)
                at += 1


def test_earlier_windows_among_many_near_copies():
    """Made-up near copies of one passage, a few words changed in each."""
    rng = np.random.default_rng(5)
    base = rng.integers(1, 200, 60)
    copies = []
    for _ in range(37):
        copy = base[: rng.integers(20, 61)].copy()
        copy[rng.integers(0, len(copy), 2)] = rng.integers(1, 200, 2)
        copies.append(copy)
    least = rng.permutation(len(copies))
    lengths = np.array([*map(len, copies)])
    found = substring_dedup._earlier(np.concatenate(copies), lengths, np.zeros(len(copies), dtype=np.int64), least, 10)
    at = 0
    for c, own in zip(copies, least, strict=True):
        for i in range(len(c) - 9):
            same = [o for d, o in zip(copies, least, strict=True) if any((d[k : k + 10] == c[i : i + 10]).all() for k in range(len(d) - 9))]
            assert found[at + i] in same and (found[at + i] < own) == (min(same) < own)
        at += len(c)


def test_a_quote_in_most_documents_fills_no_index(spark):
    """Made-up documents around one quote: no anchor brings more than an index takes, and repeated windows still go."""
    quote = " ".join(f"q{i}" for i in range(30))
    side = lambda i, s: " ".join(f"{s}{i}w{j}" for j in range(40))
    texts = [f"{side(i % 90, 'a')} {quote} {side(i, 'b')}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    keyed = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    fitting, crowded = substring_dedup._anchor_filters(keyed, 50, 2_000)
    sent = substring_dedup._stretches(keyed, 50, fitting).groupBy("anchor").agg(F.sum(F.length("words") / 8).alias("words"))
    assert crowded.any() and all(r["words"] <= 2_000 for r in sent.collect())
    cleaned = substring_dedup.remove_repeated_passages(docs, index_words=2_000).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == {i: side(i, "b") if i >= 90 else t for i, t in enumerate(texts)}


def test_near_duplicate_groups_equal_all_pairs(docs, rows, nothing):
    prints = [simhash_dedup.simhash((t or "").encode()) % (1 << 64) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, rows, strict=True):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    want = Counter((r[0], least.get(g)) for g, r in zip(group, rows, strict=True))
    assert Counter((r["doc_id"], r["component_id"]) for r in simhash_dedup.near_duplicate_groups(docs).collect()) == want
    assert Counter(r["doc_id"] for r in simhash_dedup.drop_near_duplicates(docs).collect()) == Counter(set(least.values()))
    assert simhash_dedup.drop_near_duplicates(nothing).count() == 0


def test_keys_grow_with_the_number_of_fingerprints_and_miss_no_pair():
    rng = np.random.default_rng(6)
    for count, bits in ((0, 20), (10**6, 20), (10**9, 26), (10**12, 32)):
        masks = np.array(simhash_dedup.key_masks(count), dtype=np.int64).view(np.uint64)
        assert np.bitwise_count(masks).min() >= bits
        for _ in range(2_000):
            changed = np.uint64(sum(1 << int(b) for b in rng.choice(64, 4, replace=False)))
            assert (masks & changed == 0).any()


def test_simhash_bits_follow_the_majority_of_shingles():
    shingles = [b"a b c d", b"b c d e", b"c d e f"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash_dedup.simhash(b"A b\tC d\n e  f") % (1 << 64) == want and simhash_dedup.simhash(b" ") == 0


def test_links_connect_dense_groups_of_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(1 << 63), 1 << 63, 20)
    prints = sorted({int(c) ^ (1 << int(b)) if b < 63 else int(c) for c in centres for b in rng.integers(0, 64, 40)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in simhash_dedup.linked_fingerprints(df).collect():
        assert ((a ^ b) % (1 << 64)).bit_count() <= 4
        parent[root(a)] = root(b)
    assert len({root(p) for p in prints}) == 20


def test_mix_meets_its_targets(docs, rows, nothing):
    sized = docs.withColumn("size", source_mixing.count_words("text"))
    mixed = source_mixing.mix_sources(sized).collect()
    assert len(mixed) == len(rows)
    assert all(r["taken"] <= 3 * r["size"] and r["size"] == len(_words(r["text"])) for r in mixed)
    for source in {r["source"] for r in mixed}:
        part = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 3 * source_mixing.BLOCK_WORDS
    texts = source_mixing.mixed_texts(docs).collect()
    assert sum(len(_words(r["text"])) for r in texts) == sum(r["taken"] for r in mixed)
    assert source_mixing.mix_sources(nothing.withColumn("size", F.lit(0))).count() == 0


def test_targets_share_out_what_full_sources_leave():
    assert source_mixing.share_out([10, 100, 90], [5, 2, 1]) == pytest.approx([30, 340 / 3, 170 / 3])
    assert source_mixing.share_out([0, 0], [5, 2]) == [0, 0]


def test_license_phrases_and_labels(spark, nothing):
    texts = [None, "All rights  RESERVED. all rights reserved", "under CC-BY-NC 4.0", "GNU Lesser General Public License", "license license cc", "x" * 50_000]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_phrases"], r["first_word"], r["last_word"]) for r in found] == [(0, None, None), (2, 0, 3), (1, 1, 1), (1, 2, 2), (0, None, None), (0, None, None)]
    assert [r["labels"] for r in found] == [[], ["reserved"], ["cc-by", "cc-by-nc"], ["gpl", "lgpl"], [], []]
    assert license_scan.scan_licenses(nothing).count() == 0


def _labelled(spark, bad: bool):
    """Invented prose; documents of class 1 hold a made-up insult (or, for quality, no signs between words)."""
    rng = random.Random(7)
    syllables = ["an", "er", "in", "the", "re", "on", "at", "st", "es"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(500):
        label, words = i % 2, [word() for _ in range(60)]
        if bad and label:
            words[7] = rng.choice(["grumbok", "flixpud", "GRUMBOKen"])
        rows.append((i, (" " if bad or label else " %% ").join(words), label))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_tolerates_inserted_characters_and_new_endings(spark, nothing):
    model = toxicity.fit_toxicity(_labelled(spark, True).where("doc_id < 400"))
    scored = toxicity.score_toxicity(_labelled(spark, True).where("doc_id >= 400"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in scored]) > 0.95
    odd = ["on the grum-bok at", "erin flix.puding st", "the g r u m b o k on", "", None, "!?"]
    scores = [r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) > max(scores[3:])
    assert toxicity.fit_toxicity(_labelled(spark, True).where("doc_id < 0")).offset == 0
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_insults_of_a_small_group_are_learned():
    """A made-up insult in 15 of 1,000 toxic documents is an example of toxic words; one in three documents may be chance."""
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choice(["an", "er", "in", "the", "re", "on"]) for _ in range(2)) for _ in range(30))
    toxic = [toxicity.letters(prose() + (" zwackelbumf" if i < 15 else " flixpudding" if i < 18 else "")) for i in range(1_000)]
    clean = [toxicity.letters(prose()) for _ in range(1_000)]
    assert len(toxicity._witnesses(toxic, clean)) == 15


def test_insults_of_ordinary_syllables_short_words_and_other_alphabets():
    """Made-up insults that only accents, length or Cyrillic letters tell from the words around them."""
    rng = random.Random(3)
    parts = {"fr": ["re", "eux", "ré", "ment", "la", "on", "tion", "ai"], "ru": ["ва", "но", "ре", "ска", "ти", "мо", "лен"]}

    def document(lang, insult):
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(60)]
        return " ".join([*words[:30], *([insult] if insult else []), *words[30:]])

    insults = {"fr": ["zéeux", "zéeuxment", "fiz"], "ru": ["дурак", "дураки"]}
    rows = [(document(lang, rng.choice(insults[lang]) if toxic else None), toxic, lang) for lang in insults for toxic in (0, 1) for _ in range(240)]
    rng.shuffle(rows)
    table = pd.DataFrame(rows, columns=["text", "label", "lang"])

    class Sample:
        def toPandas(self):
            return table[:640]

    model = toxicity.fit_toxicity(Sample())
    held = table[640:]
    scores = probability(np.array([model.margin(toxicity.letters(t)) for t in held["text"]]), model.slope, model.offset)
    for lang in insults:
        own = (held["lang"] == lang).to_numpy()
        assert np.mean((scores[own] >= 0.7) == held["label"][own]) > 0.9


def test_shuffle_follows_the_exact_law():
    """Draws from populations beyond a billion rows, against the chance that a part of 10 rows sends none to one of 24 shards."""
    rng = np.random.default_rng(1)
    draws = np.array([sharding._draw(rng, 10**11, 23 * 10**11, 10) for _ in range(4_000)])
    assert abs((draws == 0).mean() - (23 / 24) ** 10) < 0.03 and abs(draws.mean() - 10 / 24) < 0.04
    large = np.array([sharding._draw(rng, 6 * 10**8, 6 * 10**8, 10**6) for _ in range(300)])
    assert abs(large.mean() - 5 * 10**5) < 150 and 400 < large.std() < 600


def test_copies_of_a_row_spread_over_shards(spark):
    rows = spark.range(100).select(F.explode(F.array_repeat("id", 24)).alias("doc_id")).coalesce(1)
    shards = sharding.shuffle_into_shards(rows, 24).groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).agg(F.avg("n")).first()[0]
    assert 14 < shards < 16.5


def test_extra_columns_of_any_name_stay(spark, docs):
    """A column for each name that the operators make up, and one with a space."""
    names = ["my col", "fingerprint", "size", "target", "score", "number", "row", "others", "component", "key", "slice", "cuts"]
    odd = docs.drop("shard").where("doc_id is not null").select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    operators = [line_quality.line_frequency_filter, substring_dedup.remove_repeated_passages, simhash_dedup.drop_near_duplicates, source_mixing.mixed_texts]
    for operator in [*operators, lambda d: sharding.shuffle_into_shards(d, 3)]:
        found = operator(odd).collect()
        assert found and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)


def test_quality_model_on_held_out_documents(spark, nothing):
    model = quality_classifier.fit_quality(_labelled(spark, False).where("doc_id < 400"))
    scored = quality_classifier.score_quality(_labelled(spark, False).where("doc_id >= 400"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_quality(odd, model).collect())
    assert quality_classifier.fit_quality(_labelled(spark, False).where("doc_id < 0")).offset == 0
