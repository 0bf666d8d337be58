"""From raw documents to token ids for training, in five stages.

Each stage takes the documents its predecessor kept and returns documents again
(the last one token ids).  ``run`` stores every stage's result, so a lost executor
or a stopped run never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm import byte_bpe, queries, simhash_dedup, source_mixing, substring_dedup, toxicity
from liftlog.llm.storage import set_aside


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``n_chars`` brought up to date after a change of ``text``."""
    return (docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs).select(*[F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model, trained on the labelled ones, rejects."""
    model = queries.toxicity_model(spark, data_dir)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = toxicity.score_toxicity(docs.select("text", others.alias("others")), model).where(F.col("score") < queries.DECISION)
    return kept.select(*["text" if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 50 words and more that an earlier document has."""
    return _measured(substring_dedup.remove_repeated_passages(docs), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read the sources in their target proportions; a document appears once for each time it is read."""
    return _measured(source_mixing.mixed_texts(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, storing each result as Parquet."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = set_aside(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
