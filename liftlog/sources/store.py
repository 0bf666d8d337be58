"""A versioned table store on plain Parquet with atomic replace and append.

Every write goes to a fresh, never reused folder.  Only after Spark has
committed that folder is a one-line commit record appended to the table's
commit log; readers resolve the table from the log.  A failed or stopped
write therefore leaves the previous version intact and readable, a re-run
writes a new version with the same rows, and nothing is ever deleted.

Tables live under a root folder.  Jobs take it from the session setting
``spark.checkpoint.dir`` (a shared folder on a cluster) unless a root is
passed explicitly.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session's ``spark.checkpoint.dir``, else from the context's
    checkpoint folder.  Raises ``ValueError`` when neither is set: a folder
    chosen here could be local to one machine, where other executors would
    not find the files.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = base.rstrip("/")
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{base}/rdd")
    return base


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Live versions this store object committed itself; other writers are
        # seen by reading the commit log.
        self._known: dict = {}

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, area: str = "store") -> "TableStore":
        """A store for outputs derived from one input folder, under the shared work folder."""
        scope = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_work_dir(spark)}/liftlog/{area}/{scope}")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _commit(self, name: str, version: str, path: str, mode: str, segment: str | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        record = [(name, version, path, mode, segment, now)]
        (
            self.spark.createDataFrame(record, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self._log(name))
        )

    def commits(self, name: str) -> list:
        """Committed versions of a table, oldest first (a few rows per table)."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log(name))
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        rows = log.where(F.col("path").isNotNull()).orderBy("version").collect()
        return rows

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def write(self, name: str, df: DataFrame, partition_by: tuple = ()) -> str:
        """Replace a table with the rows of ``df``; returns the new version's folder."""
        version = _new_version()
        path = f"{self.root}/{name}/data/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, version, path, "replace", None)
        self._known[name] = [{"path": path, "mode": "replace", "segment": None}]
        return path

    def register(self, name: str, path: str) -> None:
        """Make existing Parquet data the current version of a table, without copying it."""
        self._commit(name, _new_version(), path, "replace", None)
        self._known[name] = [{"path": path, "mode": "replace", "segment": None}]

    def append(self, name: str, df: DataFrame, segment: str | None = None) -> str | None:
        """Add the rows of ``df`` to a table without rewriting existing rows.

        With a ``segment`` name the append is done at most once: a segment
        already committed since the last replace is not added again.
        """
        if segment is not None and segment in self._live_segments(name):
            return None
        version = _new_version()
        path = f"{self.root}/{name}/data/{version}"
        df.write.mode("errorifexists").parquet(path)
        live = self._live(name)
        self._commit(name, version, path, "append", segment)
        self._known[name] = [*live, {"path": path, "mode": "append", "segment": segment}]
        return path

    def _live(self, name: str) -> list:
        if name in self._known:
            return list(self._known[name])
        rows = self.commits(name)
        live: list = []
        for r in rows:
            if r["mode"] == "replace":
                live = [r]
            else:
                live.append(r)
        return live

    def _live_segments(self, name: str) -> set:
        return {r["segment"] for r in self._live(name) if r["segment"]}

    def paths(self, name: str) -> list[str]:
        live = self._live(name)
        if not live:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return [r["path"] for r in live]

    def read(self, name: str) -> DataFrame:
        """The current rows of a table: its last replace plus later appends."""
        paths = self.paths(name)
        frames = [self.spark.read.parquet(p) for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
