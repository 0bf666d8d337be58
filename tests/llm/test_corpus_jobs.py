"""Corpus jobs and the pipeline on a small folder of documents made up for the test, against brute force."""

import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from liftlog.llm import byte_bpe, queries

INSULT = "zwackelbumf"


@pytest.fixture(scope="module")
def texts():
    """400 documents; every fifth is toxic, 380 is a copy of 21, and 381 to 383 share a passage of 60 words."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(3_000)]
    found = {i: " ".join(rng.choices(words, k=rng.randint(30, 90))) for i in range(400)}
    for i in range(0, 400, 5):
        found[i] += f" {INSULT} end"
    for i in (381, 382, 383):
        found[i] += f" {' '.join(words[:60])} {' '.join(rng.choices(words, k=40))}"
    found[386] = found[21]
    found[391] = None
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `my col` string").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_shards_report_size_and_checksum(spark, folder, texts):
    for r in queries.shard_documents(spark, folder).collect():
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 8, zlib.crc32(text), "rows", None)


def test_encoding_reports_the_digests_of_ids_and_text(spark, folder, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    encoding = tiktoken.Encoding("local", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in queries.encode_documents(spark, folder).collect():
        ids = encoding.encode_ordinary(texts[r["doc_id"]] or "")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), _sha(",".join(map(str, ids)).encode()))
        assert r["decoded_sha256"] == _sha((texts[r["doc_id"]] or "").encode())


def test_repeats_report_what_is_left(spark, folder, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        windows = [tuple(words[a : a + 50]) for a in range(len(words) - 49)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), _sha(" ".join(w for k, w in enumerate(words) if k not in gone).encode()))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.remove_repeats(spark, folder).collect()}
    assert found == expected and sum(n > 0 for _, n, _ in found.values()) >= 2


@pytest.mark.parametrize("job,divisor,remainder", [(queries.score_toxic_documents, 3, 1), (queries.score_document_quality, 4, 2)])
def test_classifiers_hold_documents_out(spark, folder, texts, job, divisor, remainder):
    found = job(spark, folder).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % divisor == remainder)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= queries.DECISION)


def test_pipeline_stages_take_effect(spark, folder, texts):
    docs = queries.documents(spark, folder)
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    kept = {r["doc_id"] for r in clean.collect()}
    assert not any(INSULT in (texts[i] or "") for i in kept) and len(kept) > 300
    single = stages["near_duplicates"](spark, clean, folder)
    left = {r["doc_id"] for r in single.collect()}
    assert kept - left == {386}
    cut = stages["repeated_passages"](spark, single, folder)
    lengths = {r["doc_id"]: (r["n_chars"], r["text"]) for r in cut.collect()}
    assert all(n == (None if t is None else len(t)) for n, t in lengths.values())
    assert len(lengths[382][1].split()) == len(texts[382].split()) - 60 and lengths[381][1] == texts[381]
    mixed = stages["source_mix"](spark, cut, folder)
    assert clean.columns == single.columns == cut.columns == mixed.columns == docs.columns
    for r in mixed.collect():
        assert re.sub(r"\s+", " ", r["text"]) in re.sub(r"\s+", " ", lengths[r["doc_id"]][1]) and r["my col"] == "kept"
    coded = stages["token_ids"](spark, mixed, folder)
    assert coded.count() == mixed.count() and coded.where(~F.col("round_trip")).count() == 0
