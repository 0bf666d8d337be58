"""Replace whole groups of a table: the building block of merges and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups in parts: the condition on the keys that all groups of a part meet, and no other's, and the groups.
Parts = Sequence[tuple[Column, DataFrame]]


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def keep_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) appears in ``groups``."""
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(g[f"_g_{k}"])
        cond = term if cond is None else cond & term
    return df.join(g, cond, "left_semi")


def drop_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) does not appear in ``groups``."""
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(g[f"_g_{k}"])
        cond = term if cond is None else cond & term
    return df.join(g, cond, "left_anti")


def keep_parts(df: DataFrame, parts: Parts, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in one of ``parts``; each part is joined by itself, so that a small one is broadcast."""
    return reduce(DataFrame.unionByName, [keep_groups(df.where(here), groups, keys) for here, groups in parts])


def replace_parts(stored: DataFrame, fresh: DataFrame, parts: Parts, keys: Sequence[str]) -> DataFrame:
    """``stored`` with every group listed in ``parts`` replaced by the rows of ``fresh``."""
    others = [drop_groups(stored.where(here), groups, keys) for here, groups in parts]
    return reduce(DataFrame.unionByName, [*others, fresh.select(*stored.columns)])
