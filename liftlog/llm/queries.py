"""Ready-to-run corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source) and, for
the trained classifiers, ``labels.parquet`` (doc_id, quality, toxic).  Each job
runs one operator over all documents with production settings and reports the
operator's decisions per document.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm import (
    byte_bpe,
    collocations,
    katz_backoff,
    license_scan,
    line_quality,
    quality_classifier,
    sharding,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    toxicity,
    training,
    weighted_minhash,
    whitening,
)
from liftlog.sources.tables import table_path

SHARDS = 24
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 uniformly shuffled shards whose row counts differ by one at most."""
    placed = sharding.shuffle_into_shards(documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the lines that many documents of a source share out of all documents, and judge them by length, inner repetition and what is left."""
    judged = line_quality.line_frequency_filter(documents(spark, data_dir), host="source")
    return judged.withColumn("left_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).drop("text", "lang", "source", "n_chars")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents beside a half-edited form of each, and measure how alike they stay."""
    return weighted_minhash.compare_with_edits(documents(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the multilingual byte-level vocabulary, decode the ids again, and digest both."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = byte_bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    digits = [b"%d," % i for i in range(len(vocabulary))]

    def digest(batches):
        table = byte_bpe.Ragged.of_strings(digits)
        for batch in batches:
            ids = [np.asarray(x.values) for x in batch.column("ids")]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(table.join(x).tobytes()[:-1]).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in batch.column("decoded")], pa.string()),
                }
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return byte_bpe.decode_ids(coded, vocabulary).mapInArrow(digest, schema)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents: base phrases with their places, and every recognised license."""
    found = license_scan.scan_licenses(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 5, 2, 1, 5, ... with at most three passes over any source."""
    sized = documents(spark, data_dir).select("doc_id", "source", source_mixing.count_words("text").alias("size"))
    return source_mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "pieces")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are within four bits, directly or in steps."""
    grouped = simhash_dedup.near_duplicate_groups(documents(spark, data_dir).select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


# Documents are held out from training by a checksum of their id: (divisor, remainder held out).
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)
DECISION = 0.7


def _held_out(fold: tuple[int, int]) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold[0] == fold[1], F.lit(False))


def _labelled(spark: SparkSession, data_dir: str, label: str, rows: int, fold: tuple[int, int]) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return training.labelled_sample(documents(spark, data_dir), labels, label, rows, learn=~_held_out(fold))


def _decided(scored: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scored.select("doc_id", _held_out(fold).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model that all jobs use, trained outside the held-out third of the labelled documents."""
    return toxicity.fit_toxicity(_labelled(spark, data_dir, "toxic", toxicity.TRAINING_ROWS, TOXICITY_FOLD))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on the labelled ones outside the held-out third."""
    scored = toxicity.score_toxicity(documents(spark, data_dir).select("doc_id", "text"), toxicity_model(spark, data_dir))
    return _decided(scored, TOXICITY_FOLD)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with a model trained on the labelled ones outside the held-out quarter."""
    model = quality_classifier.fit_quality(_labelled(spark, data_dir, "quality", quality_classifier.TRAINING_ROWS, QUALITY_FOLD))
    return _decided(quality_classifier.score_quality(documents(spark, data_dir).select("doc_id", "text"), model), QUALITY_FOLD)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has, from all documents."""
    cleaned = substring_dedup.remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))

    def digest(batches):
        for batch in batches:
            kept = [hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(kept)], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return cleaned.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language, over all documents, whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir).select("text", "lang"))


LANGUAGE_MODEL_FOLD = (7, 2)
LANGUAGE_MODEL_ORDER = 3


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of all documents under a backoff model of word sequences, learned from six of seven."""
    held_out = _held_out(LANGUAGE_MODEL_FOLD)
    scored = katz_backoff.score_texts(documents(spark, data_dir).select("doc_id", "text"), ~held_out, LANGUAGE_MODEL_ORDER)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 leading principal components, one row for each component."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = whitening.whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
