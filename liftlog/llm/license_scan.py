"""License notices in documents, found through a positional index of rare words.

Every known notice is posted under its rarest word, rarity being measured over
the scanned documents themselves.  A document is read once for those rare words;
each hit says where a notice would have to start, the notice's second rarest word
must stand at its own distance, and the key phrase is then verified word by word.
All of it is built-in Spark expressions on the document's row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices as (label, words, key phrase that must be there in full).  In the first group the
# notice is the phrase itself.
PHRASES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
]
NOTICES = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("artistic", "the artistic license 2 0", "artistic license"),
    ("boost", "boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    ("creative-commons", "licensed under a creative commons attribution license", "creative commons"),
    ("epl", "eclipse public license version 2 0", "eclipse public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    ("mpl", "mozilla public license version 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), lambda w: w != "")


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all of ``docs``."""
    vocabulary = sorted({w for _, words, _ in PHRASES + NOTICES for w in words.split()})
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.array_intersect(words_of(F.col("text")), known).alias("words"))
    counts = found.select(F.explode("words").alias("word")).groupBy("word").count()
    # At most one row per word of the notices reaches Spark's driver.
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (frequency.get(w, 0) + 1)) for w in vocabulary}


def _postings(rarity: dict[str, float]) -> Column:
    """The index: one entry per notice, with its rarest words and where they stand in it."""
    entries = []
    for i, (label, notice, key) in enumerate(PHRASES + NOTICES):
        words, key_words = notice.split(), key.split()
        # The rare words are taken from the key phrase, so that a notice cut short is found too.
        key_at = next(at for at in range(len(words)) if words[at : at + len(key_words)] == key_words)
        first, second = sorted(range(len(key_words)), key=lambda k: (-rarity[key_words[k]], k))[:2]
        fields = {
            "label": F.lit(label),
            "is_phrase": F.lit(i < len(PHRASES)),
            "words": F.array(*map(F.lit, words)),
            "key_words": F.array(*map(F.lit, key_words)),
            "key_at": F.lit(key_at),
            "rare": F.lit(key_words[first]),
            "rare_at": F.lit(first),
            "second": F.lit(key_words[second]),
            "second_at": F.lit(second),
        }
        entries.append(F.struct(*[v.alias(k) for k, v in fields.items()]))
    return F.array(*entries)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in every document.

    Returns the columns of ``docs`` with n_words, n_phrases (places of the base
    phrases), first_word and last_word (smallest and largest start of these,
    counted in words from 0, NULL if none), phrase_labels and labels (base ones;
    all) as sorted arrays, and score: the largest share of a found notice's words
    that stand in their place, 0 if none was found.  A NULL text counts as empty.
    Columns of these names are replaced.
    """
    made = ("n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score")
    docs = docs.drop(*made)
    rarity = word_rarity(docs)
    postings = _postings(rarity)
    rare = sorted({max(key.split(), key=lambda w: (rarity[w], -key.split().index(w))) for _, _, key in PHRASES + NOTICES})

    # Positions of the rare words, then of each key phrase they would belong to.
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    starts = F.flatten(
        F.transform(
            F.col("hits"),
            lambda i: F.transform(
                F.filter(F.col("postings"), lambda p: p["rare"] == F.get("words", i)),
                lambda p: F.struct((i - p["rare_at"]).alias("at"), p.alias("notice")),
            ),
        )
    )

    def verified(c: Column) -> Column:
        at, notice = c["at"], c["notice"]
        second = F.get("words", at + notice["second_at"]) == notice["second"]
        return (at >= 0) & second & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.size(notice["key_words"])) == notice["key_words"])

    def in_place(c: Column) -> Column:
        notice, start = c["notice"], c["at"] - c["notice"]["key_at"]
        same = F.filter(
            F.transform(notice["words"], lambda w, k: (start + k >= 0) & (F.get("words", F.greatest(start + k, F.lit(0))) == w)),
            lambda x: x,
        )
        return F.size(same) / F.size(notice["words"])

    found = F.transform(
        F.filter(starts, verified),
        lambda c: F.struct(c["at"].alias("at"), c["notice"]["label"].alias("label"), c["notice"]["is_phrase"].alias("is_phrase"), in_place(c).alias("share")),
    )
    packed = docs.select(F.struct(*docs.columns).alias("row"), words_of(F.col("text")).alias("words"))
    packed = packed.withColumn("hits", hits)
    located = packed.withColumn("postings", F.when(F.size("hits") > 0, postings)).withColumn("found", F.coalesce(found, F.array().cast("array<struct<at:int,label:string,is_phrase:boolean,share:double>>")))
    phrases = F.filter("found", lambda c: c["is_phrase"])
    return located.withColumn("phrases", phrases).select(
        "row.*",
        F.size("words").cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_phrases"),
        F.array_min("phrases.at").cast("long").alias("first_word"),
        F.array_max("phrases.at").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("phrases.label")).alias("phrase_labels"),
        F.array_sort(F.array_distinct("found.label")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )
