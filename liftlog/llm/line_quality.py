"""Rule-based quality filter with cross-document line frequency.

Menus, cookie notices and footers repeat across the documents of one host.
Lines are normalised and hashed, the distinct documents holding a line are
counted per host, lines in too many of them are taken out of every text, and a
document that loses most of its words is rejected.  Simple rules (length, inner
repetition) judge each document as it was given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.llm.batches import Words, encoded, map_batches, text_slices, window_hashes
from liftlog.llm.storage import set_aside

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is boilerplate when more than this many distinct documents of its host hold it, however large the host is.
LINE_DOCUMENTS = 10
# Shorter lines (UTF-8 bytes, gaps counted as one) are never boilerplate: ordinary ones recur by chance.
MIN_LINE_BYTES = 20
# A document must keep this share of its words once boilerplate is gone.
MIN_KEPT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words"]


def line_hash(line: bytes, host: int = 0) -> int | None:
    """Hash of a host's line without regard to letter case or the width of its gaps; None if it is too short to be boilerplate."""
    plain = b" ".join(line.decode().lower().encode().split())
    return xxhash.xxh64_intdigest(plain, host % (1 << 64)) - (1 << 63) if len(plain) >= MIN_LINE_BYTES else None


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text: words inside any ``size``-word sequence that occurs at least twice in that text."""
    texts = len(words.first) - 1
    if len(words) < size:
        return np.zeros(texts, dtype=np.int64)
    at = np.flatnonzero(words.text[: 1 - size] == words.text[size - 1 :])
    # The text number joins the hash, so that sequences repeat only within one text.
    windows = window_hashes(words.hashes(), size)[at] + words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    codes, distinct = pd.factorize(windows)
    at = at[(np.bincount(codes, minlength=len(distinct)) > 1)[codes]]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[at + i] = True
    return np.bincount(words.text[covered], minlength=texts)


def _hash_lines(batches):
    for batch in text_slices(batches):
        texts = zip(encoded(batch.column("text")), batch.column("host").to_pylist(), strict=True)
        lines = [list({line_hash(line, host) for line in text.split(b"\n")} - {None}) for text, host in texts]
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(lines, pa.list_(pa.int64()))], ["document", "lines"])


def common_lines(lines: DataFrame, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``line`` (a host's line, as its hash) and ``held_by`` of the lines that more than ``documents`` distinct documents hold.

    ``lines`` has one row per line and distinct document.
    """
    return lines.groupBy("line").agg(F.count("document").alias("held_by")).where(F.col("held_by") > documents)


def _clean(batches):
    for batch in text_slices(batches):
        texts = encoded(batch.column("text"))
        words = Words(texts)
        left, rows = [], []
        for text, string, host, common in zip(texts, *(batch.column(c).to_pylist() for c in ("text", "host", "common")), strict=True):
            common = set(common or ())
            seen, repeats, lost, stay = set(), 0, 0, []
            for line in text.split(b"\n"):
                n = len(line.split())
                if n:
                    repeats += line in seen
                    seen.add(line)
                if common and line_hash(line, host) in common:
                    lost += n
                else:
                    stay.append(line)
            symbols = sum(map(text.count, (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS)))))
            chars = len(string or "") - sum(map((string or "").count, " \t\n\v\f\r"))
            rows.append((chars, symbols, repeats, lost))
            left.append(None if string is None else b"\n".join(stay))
        chars, symbols, repeats, lost = zip(*rows, strict=True)
        counts = [np.diff(words.first), chars, symbols, repeats, repeated_words(words), lost]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(left, pa.binary()).cast(pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["row", "text", *_COUNTS]
        )


def line_frequency_filter(docs: DataFrame, host: str = "source") -> DataFrame:
    """Take the lines that a host repeats out of every document, and judge what is left.

    Returns the columns of ``docs``, with ``text`` less its boilerplate lines,
    then n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (all of the
    text as given), n_common_words (words taken out), base_failed and kept.  Exact
    copies of a document count once: they say nothing about boilerplate.  A NULL
    or empty text has no words and fails; a NULL host is a host of its own;
    repeated rows are judged alike.  Columns of ``docs`` with the names of new ones are
    replaced.
    """
    names = [c for c in docs.columns if c not in (*_COUNTS, "base_failed", "kept")]
    name = F.coalesce(F.col(f"`{host}`").cast("string"), F.lit(""))
    owner = F.xxhash64(F.col(f"`{host}`").isNull(), name)
    row = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"])
    packed = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"), owner.alias("host")).withColumn("document", F.xxhash64("host", "text"))
    hashed = map_batches(packed.select("host", "document", "text"), _hash_lines, "document long, lines array<long>")
    distinct = set_aside(hashed.dropDuplicates(["document"]), "line-hashes")
    lines = distinct.select("document", F.explode("lines").alias("line"))
    common = lines.join(common_lines(lines), "line", "left_semi").groupBy("document").agg(F.collect_list("line").alias("common"))
    # Merged at any size: an executor never has to hold the lists of all documents.
    found = packed.join(common.hint("merge"), "document", "left").select("row", "host", "text", "common")
    cleaned = map_batches(found, _clean, T.StructType([packed.schema["row"], packed.schema["text"], *(T.StructField(c, T.LongType()) for c in _COUNTS)]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = F.col("n_words") - F.col("n_common_words") < MIN_KEPT_SHARE * F.col("n_words")
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in names]
    return cleaned.select(*columns, *_COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))
