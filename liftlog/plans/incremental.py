"""Incremental maintenance of the session mart and the PR tracker.

Newly entered rows touch a few sessions (or series); only those are recomputed, from
all of their rows, and only the hash buckets in which they differ are written.  The
result equals a full rebuild, and repeating a merge changes nothing.  Both tables are
bucketed by exercise series (``liftlog.sources.buckets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.operators.groups import Parts, distinct_keys, keep_groups, keep_parts
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import marts
from liftlog.plans.marts import SESSION_KEYS
from liftlog.sources.buckets import merge_groups
from liftlog.sources.store import TableStore


def _stored(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.write(name, df)
    return store.read(name)


# Share of the touched sessions, those dated first, that are looked up apart from the rest.
LATE_SHARE = 0.01


def touched_sessions(store: TableStore, new_staged: DataFrame) -> Parts:
    """The sessions that receive a row, the few entered long after their date apart from the rest.

    Most new rows belong to recent sessions.  Older sessions, nearly the whole table,
    are then compared with a short list only, which Spark broadcasts instead of shuffling them.
    """
    touched = _stored(store, "touched_sessions", distinct_keys(new_staged, SESSION_KEYS))
    since = touched.agg(F.percentile_approx("logged_date", LATE_SHARE)).first()[0]
    if since is None:
        return []
    late = F.col("logged_date") < F.lit(since)
    return [(late, _stored(store, "late_sessions", touched.where(late))), (~late, touched.where(~late))]


def merge_sessions(store: TableStore, path: str, all_staged: DataFrame, new_staged: DataFrame) -> list[int]:
    """Merge newly staged sets into the session table at ``path``; returns the buckets written.

    Every session that receives a row is recomputed from all its staged rows (late
    rows dated long ago included); other sessions keep their stored row.  ``store``
    takes the recomputed sessions until they are merged.
    """
    touched = touched_sessions(store, new_staged)
    if not touched:
        return []
    fresh = _stored(store, "merged_sessions", marts.fct_workout_session(keep_parts(all_staged, touched, SESSION_KEYS)))
    return merge_groups(store.spark, path, fresh, touched, SESSION_KEYS, SERIES_KEYS)


def merge_pr_tracker(store: TableStore, path: str, all_sessions: DataFrame, new_staged: DataFrame) -> list[int]:
    """Bring the PR tracker at ``path`` up to date with newly staged sets; returns the buckets written.

    A back-dated session changes later previous-bests and PR flags and
    earlier ranks, so whole series are recomputed; others keep their rows.
    """
    touched = _stored(store, "touched_series", distinct_keys(new_staged, SERIES_KEYS))
    fresh = _stored(store, "merged_series", marts.fct_pr_tracker(keep_groups(all_sessions, touched, SERIES_KEYS)))
    return merge_groups(store.spark, path, fresh, [(F.lit(True), touched)], SERIES_KEYS, SERIES_KEYS)
