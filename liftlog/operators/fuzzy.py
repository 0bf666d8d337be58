"""Pairs of strings within a small edit distance, without comparing all pairs.

A string is cut into ``k + 1`` pieces.  ``k`` edits cannot touch all of them, so
any string within that distance holds one piece unchanged, at most ``k`` places
from where it was.  Pieces are therefore matched by length of the cut string,
piece number and text, which takes a fixed number of keys per string however long
it is.  Spark's ``levenshtein`` in its threshold form then verifies every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, number: int, k: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a string of this length."""
    start = F.floor(length * number / (k + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (k + 1)).cast("int") - start


def _key(length: Column, number: int, text: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(number).alias("number"), text.alias("text"))


def own_pieces(name: Column, k: int) -> Column:
    """Keys of a string's own ``k + 1`` pieces."""
    length = F.length(name)
    keys = []
    for number in range(k + 1):
        start, size = _piece(length, number, k)
        keys.append(_key(length, number, F.substring(name, start + 1, size)))
    return F.array(*keys)


def possible_pieces(name: Column, k: int) -> Column:
    """Keys under which strings of the same or a smaller length, within distance ``k``, hold a piece of this one."""
    keys = []
    for shorter in range(k + 1):
        length = F.length(name) - shorter
        for number in range(k + 1):
            start, size = _piece(length, number, k)
            for shift in range(-k, k + 1):
                at = start + shift
                fits = (length >= 0) & (at >= 0) & (at + size <= F.length(name))
                keys.append(F.when(fits, _key(length, number, F.substring(name, at + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def edit_distance_links(names: DataFrame, col: str, k: int = 2) -> DataFrame:
    """Verified pairs ``(a, b)`` with ``a < b`` and Levenshtein distance at most ``k``.

    ``names`` holds strings in column ``col`` (repeats are removed, NULL is left
    out).  Strings of up to ``k`` characters have empty pieces and are compared
    with all strings of nearly their length.
    """
    base = names.select(F.col(col).alias("name")).where(F.col("name").isNotNull()).distinct()
    cut = base.select(F.col("name").alias("x"), F.explode(own_pieces(F.col("name"), k)).alias("key"))
    probing = base.select(F.col("name").alias("y"), F.explode(possible_pieces(F.col("name"), k)).alias("key"))
    pairs = cut.join(probing, "key").where(F.col("x") != F.col("y"))
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return pairs.where(F.levenshtein("a", "b", k) >= 0)
