"""Streaming jobs.  Each ``start_*`` function takes a streaming DataFrame and
folders for output and checkpoint, and returns the started ``StreamingQuery``;
each ``read_*`` function returns the job's current result as a batch
DataFrame.  Progress and state live in the checkpoint folder, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftlog.functions.dates import utc_date
from liftlog.operators import series
from liftlog.operators.groups import distinct_keys, keep_groups
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import marts, staging
from liftlog.plans.marts import SESSION_KEYS
from liftlog.plans.uploads import CHECK_COLUMNS, loaded_rows, typed_records, upload_checks
from liftlog.schemas import WORKOUT_SETS
from liftlog.sources import buckets
from liftlog.sources.csv_uploads import parse_uploads
from liftlog.streaming import changelog

RAW_COLUMNS = tuple(f.name for f in WORKOUT_SETS.fields)


def _start(df: DataFrame, checkpoint: str, trigger: dict, output_mode: str, sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


# ---------------------------------------------------------------- append-only outputs


def start_dedupe_sets(
    arrivals: DataFrame, out: str, checkpoint: str, trigger: dict, watermark: str | None = None
) -> StreamingQuery:
    """Append each distinct raw row once (all nine columns, NULL equal to NULL).

    Rows may arrive in any order, so every key stays in the state.  Where files
    are known to arrive in ``entered_at`` order, a ``watermark`` bounds the state to
    that span; rows that are later than it are then dropped.
    """
    timed = arrivals.withWatermark("entered_at", watermark) if watermark else arrivals
    deduped = timed.dropDuplicates(list(RAW_COLUMNS))
    return _start(deduped, checkpoint, trigger, "append", out)


def start_late_arrivals(arrivals: DataFrame, out: str, checkpoint: str, trigger: dict, lag_days: int = 2) -> StreamingQuery:
    """Append rows entered ``lag_days`` or more UTC days after their date to an audit table."""
    lag = F.datediff(utc_date(F.col("entered_at")), F.col("date"))
    late = arrivals.where(F.col("date").isNotNull() & (lag >= lag_days)).select(
        "athlete_id", "date", "exercise", "entered_at", lag.alias("lag_days")
    )
    return _start(late, checkpoint, trigger, "append", out)


def read_files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# ---------------------------------------------------------------- running aggregates


def _changelog_sink(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, path, batch_id)

    return sink


def start_session_totals(arrivals: DataFrame, log: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep per-session aggregates of staged sets in state; each batch logs the sessions it changed.

    No watermark: a set may arrive weeks after its session and must still
    count, so session state is kept for good (one row per session).
    """
    staged = staging.stg_workout_log(arrivals)
    agg = staged.groupBy(*SESSION_KEYS, "is_unilateral", "expected_sets").agg(*marts.session_aggregates())
    return _start(agg, checkpoint, trigger, "update", _changelog_sink(log))


def read_session_totals(spark: SparkSession, log: str) -> DataFrame:
    keys = [*SESSION_KEYS, "is_unilateral", "expected_sets"]
    return marts.finish_sessions(changelog.current(spark.read.parquet(log), keys))


def start_daily_volume(arrivals: DataFrame, log: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running per-athlete daily sets, reps and volume of staged rows; late rows update their day."""
    staged = staging.stg_workout_log(arrivals)
    agg = staged.groupBy("athlete_id", "logged_date").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("reps").cast("bigint").alias("total_reps"),
        F.sum("set_volume_lbs").cast("decimal(27,2)").alias("volume_lbs"),
    )
    return _start(agg, checkpoint, trigger, "update", _changelog_sink(log))


def read_daily_volume(spark: SparkSession, log: str) -> DataFrame:
    return changelog.current(spark.read.parquet(log), ["athlete_id", "logged_date"])


def start_active_athletes(arrivals: DataFrame, log: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Staged sets per date and athlete; the exact distinct count per date is taken on read."""
    staged = staging.stg_workout_log(arrivals)
    agg = staged.groupBy("logged_date", "athlete_id").agg(F.count(F.lit(1)).alias("sets"))
    return _start(agg, checkpoint, trigger, "update", _changelog_sink(log))


def read_active_athletes(spark: SparkSession, log: str) -> DataFrame:
    per_athlete = changelog.current(spark.read.parquet(log), ["logged_date", "athlete_id"])
    return per_athlete.groupBy("logged_date").agg(
        F.count(F.lit(1)).alias("athletes"), F.sum("sets").cast("bigint").alias("sets")
    )


def start_latest_weight(arrivals: DataFrame, log: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Each athlete's latest staged weigh-in (heaviest on the latest date) and reading count."""
    staged = staging.stg_weight_log(arrivals)
    agg = staged.groupBy("athlete_id").agg(
        F.max(F.struct("logged_date", "weight_lbs")).alias("_latest"), F.count(F.lit(1)).alias("weigh_ins")
    )
    return _start(agg, checkpoint, trigger, "update", _changelog_sink(log))


def read_latest_weight(spark: SparkSession, log: str) -> DataFrame:
    cur = changelog.current(spark.read.parquet(log), ["athlete_id"])
    return cur.select(
        "athlete_id",
        F.col("_latest.logged_date").alias("latest_date"),
        F.col("_latest.weight_lbs").alias("latest_lbs"),
        "weigh_ins",
    )


# ---------------------------------------------------------------- PR alerts


ALERT_COLUMNS = (
    "athlete_id",
    "logged_date",
    "exercise",
    "side",
    "max_weight_lbs",
    "prev_best_weight_lbs",
    "weight_pr_increase_lbs",
)


# The heaviest weight that a batch brought for each session, in the hash bucket of its series.
_SESSION_LOG = (
    "athlete_id long, logged_date date, day_type string, exercise string, side string, max_weight_lbs decimal(6,2), batch_id long, bucket int"
)


def _series_alerts(sessions: DataFrame) -> DataFrame:
    """The alerts of each series (PRs beyond a first session), and a marker row for the series itself."""
    weight, best = F.col("max_weight_lbs"), F.col("prev_best_weight_lbs")
    known = sessions.select(
        "*",
        series.previous_best("max_weight_lbs").alias("prev_best_weight_lbs"),
        (F.row_number().over(series.series_order()) == 1).alias("is_marker"),
    ).where(F.col("is_marker") | (weight > best))
    # A first session is never an alert, so its row serves as the marker.
    increase = (weight - best).cast("decimal(7,2)").alias("weight_pr_increase_lbs")
    return known.select(*ALERT_COLUMNS[:-1], increase, "is_marker")


def start_pr_alerts(arrivals: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Log each batch's sessions, and the alerts of every series that the batch touches.

    A batch writes a marker and the current alerts of its series, so alerts withdrawn
    by a late row disappear when the series' latest batch is read.  Sessions are kept
    in hash buckets of their series: a batch reads earlier sessions only from the
    buckets that it touches, and a replayed batch writes the same rows again.
    """
    log = f"{folder}/sessions"

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = staging.stg_workout_log(batch).groupBy(*SESSION_KEYS).agg(F.max("weight_lbs").alias("max_weight_lbs"))
        buckets.write_buckets(arrived, f"{log}/batch_id={batch_id}", SERIES_KEYS)
        stored = batch.sparkSession.read.schema(_SESSION_LOG).parquet(log)
        sessions = stored.where(F.col("batch_id") == batch_id)
        if batch_id > 0:
            touched = [r["bucket"] for r in sessions.select("bucket").distinct().collect()]
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
            whole = keep_groups(earlier, distinct_keys(sessions, SERIES_KEYS), SERIES_KEYS).unionByName(sessions)
            sessions = whole.groupBy(*SESSION_KEYS).agg(F.max("max_weight_lbs").alias("max_weight_lbs"))
        changelog.write_batch(_series_alerts(sessions), f"{folder}/alerts", batch_id)

    return _start(arrivals, checkpoint, trigger, "append", sink)


def read_pr_alerts(spark: SparkSession, folder: str) -> DataFrame:
    log = spark.read.parquet(f"{folder}/alerts")
    return changelog.latest_groups(log, SERIES_KEYS).where(~F.col("is_marker")).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- upload ingest


def start_upload_ingest(uploads: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Check and type each arriving upload once; log outcomes and the typed rows of passing workout uploads.

    An upload id already logged by an earlier batch is skipped, so a
    re-delivered upload is applied at most once; a replayed batch rewrites
    its own folders.
    """
    outcomes_log = f"{folder}/outcomes"
    records_log = f"{folder}/records"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["upload_id"])
        try:
            seen = spark.read.parquet(outcomes_log).where(F.col("batch_id") < batch_id).select("upload_id")
            fresh = fresh.join(seen, "upload_id", "left_anti")
        except Exception as exc:  # first batch: nothing logged yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        # Kept while the batch is written: outcomes and rows come from the same records.
        typed = typed_records(parse_uploads(fresh)).persist()
        checks = upload_checks(fresh, typed)
        changelog.write_batch(checks.select(*CHECK_COLUMNS, "uploaded_at"), outcomes_log, batch_id)
        passing = checks.where(F.col("passes") & (F.col("kind") == "workout_log")).select("upload_id", "uploaded_at")
        rows = loaded_rows(typed.join(passing.select("upload_id"), "upload_id", "left_semi"), passing, "workout_log")
        changelog.write_batch(rows, records_log, batch_id)
        typed.unpersist()

    return _start(uploads, checkpoint, trigger, "append", sink)


def read_upload_ingest(spark: SparkSession, folder: str, initial: DataFrame) -> DataFrame:
    """The raw workout table: each athlete's latest passing workout upload replaces the initial rows.

    The winner is the latest by upload time (ties to the larger id), so an
    earlier-stamped upload arriving late never wins.
    """
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    winners = (
        outcomes.where(F.col("passes") & (F.col("kind") == "workout_log"))
        .groupBy("athlete_id")
        .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_w"))
        .select("athlete_id", F.col("_w.upload_id").alias("upload_id"))
    )
    records = changelog.read_all(spark, f"{folder}/records", None)
    loaded = records.join(winners.select("upload_id"), "upload_id", "left_semi").select(*RAW_COLUMNS)
    kept = initial.join(winners.select("athlete_id"), "athlete_id", "left_anti").select(*RAW_COLUMNS)
    return kept.unionByName(loaded)
