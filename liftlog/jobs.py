"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``workout_sets.parquet``,
``weigh_ins.parquet`` and ``uploads.parquet``.  Jobs that must persist a
table (marts, quarantines, loads, merges, exports, streams) write it to a
versioned store under the session's shared work folder and return the
stored rows read back.

Reports run for a pinned reporting date and cut-off so that reruns are
reproducible; call the plan functions directly for other dates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog import schemas
from liftlog.functions import casting
from liftlog.operators.series import SERIES_KEYS
from liftlog.plans import analytics, dashboard, export, habits, incremental, marts, names, quality, refresh, reports, staging
from liftlog.plans import uploads as uploads_plan
from liftlog.sources import buckets, csv_folder, csv_uploads, tables
from liftlog.sources.store import TableStore

# Reporting date of the shipped jobs: the day after the logs' last date.
REPORT_DATE = dt.date(2026, 7, 1)
# Entry time separating the stored history from newly entered rows in the merge jobs.
MERGE_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return spark.table(name)


def _materialize(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore.for_data(spark, data_dir)
    store.write(name, df)
    return store.read(name)


# ---------------------------------------------------------------- building blocks


def staged_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_workout_log(tables.workout_sets(spark, data_dir))


def staged_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_weight_log(tables.weigh_ins(spark, data_dir))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_workout_session(staged_sets(spark, data_dir))


def daily_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_daily_weight(staged_weights(spark, data_dir))


# ---------------------------------------------------------------- staging and marts


def stg_workout_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged workout sets, published as the ``stg_workout_log`` view."""
    return _publish(spark, "stg_workout_log", staged_sets(spark, data_dir))


def stg_weight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged weigh-ins, published as the ``stg_weight_log`` view."""
    return _publish(spark, "stg_weight_log", staged_weights(spark, data_dir))


def fct_workout_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session mart, written in full to the store."""
    return _materialize(spark, data_dir, "fct_workout_session", sessions(spark, data_dir))


def fct_pr_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR tracker mart, written in full to the store."""
    return _materialize(spark, data_dir, "fct_pr_tracker", marts.fct_pr_tracker(sessions(spark, data_dir)))


def fct_daily_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily body-weight mart, written in full to the store."""
    df = daily_weight(spark, data_dir).select(*marts.DAILY_WEIGHT_COLUMNS)
    return _materialize(spark, data_dir, "fct_daily_weight", df)


# ---------------------------------------------------------------- endpoints and dashboard


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weight_trend(daily_weight(spark, data_dir))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_report(sessions(spark, data_dir))


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.progress_report(sessions(spark, data_dir), REPORT_DATE)


def most_stale_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_stale_exercise(sessions(spark, data_dir), REPORT_DATE)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_stats(staged_weights(spark, data_dir), sessions(spark, data_dir), REPORT_DATE)


def set_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log endpoint with the dashboard filters set to push days and the term 'LEFT'."""
    return reports.set_log(staged_sets(spark, data_dir), day_type="push", search="LEFT")


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of total volume for the label 'goblet squat'."""
    return reports.metric_series(session_report(spark, data_dir), "goblet squat", "total_volume")


def staleness_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staleness_board(progress_report(spark, data_dir))


def exercise_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart selector labels for pull days."""
    return reports.exercise_catalog(session_report(spark, data_dir), "pull")


def progress_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.progress_by_day(progress_report(spark, data_dir))


def urgency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.urgency_counts(staleness_board(spark, data_dir))


# ---------------------------------------------------------------- analytics


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.pr_history(sessions(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_volume(sessions(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_summary(history(spark, data_dir))


def side_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.side_imbalance(sessions(spark, data_dir))


def compliance_by_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.compliance_by_exercise(sessions(spark, data_dir))


def exercise_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exercise_popularity(sessions(spark, data_dir))


def current_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.current_bests(sessions(spark, data_dir))


def strength_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.strength_percentile(current_bests(spark, data_dir))


def pr_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pr_leaderboard(sessions(spark, data_dir))


def weight_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weight_change_windows(staged_weights(spark, data_dir), REPORT_DATE)


def weight_vs_volume_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weight_vs_volume_weekly(staged_weights(spark, data_dir), sessions(spark, data_dir))


def athlete_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.athlete_last_activity(staged_sets(spark, data_dir), staged_weights(spark, data_dir), REPORT_DATE)


def daily_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_training_summary(sessions(spark, data_dir))


def training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.training_blocks(staged_sets(spark, data_dir))


def approx_athletes_by_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_athletes_by_exercise(staged_sets(spark, data_dir))


def approx_weekly_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_weekly_active_athletes(staged_sets(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_weight_quantiles(sessions(spark, data_dir))


def exercise_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exercise_name_clusters(staged_sets(spark, data_dir))


def body_weight_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.body_weight_trend_fit(staged_weights(spark, data_dir))


def volume_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.volume_prs(history(spark, data_dir))


def sessions_since_weight_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sessions_since_weight_pr(history(spark, data_dir))


# ---------------------------------------------------------------- data quality


def dropped_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staging drops, written to the ``quarantine_dropped_sets`` table."""
    df = quality.dropped_sets(tables.workout_sets(spark, data_dir))
    return _materialize(spark, data_dir, "quarantine_dropped_sets", df)


def duplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sets(tables.workout_sets(spark, data_dir))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_entries(tables.workout_sets(spark, data_dir))


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_variants(tables.workout_sets(spark, data_dir))


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.overlong_values(tables.workout_sets(spark, data_dir))


def side_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.side_mismatch(sessions(spark, data_dir))


def repeated_weigh_in_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_weigh_in_dates(staged_weights(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(
        {
            "workout_sets": tables.workout_sets(spark, data_dir),
            "weigh_ins": tables.weigh_ins(spark, data_dir),
            "uploads": tables.uploads(spark, data_dir),
        }
    )


def body_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.body_weight_outliers(staged_weights(spark, data_dir))


def future_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.future_dated_rows(tables.workout_sets(spark, data_dir))


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logs' column rules as tests over both staging relations and the session mart."""
    return quality.data_tests(staged_sets(spark, data_dir), staged_weights(spark, data_dir), sessions(spark, data_dir))


# ---------------------------------------------------------------- habits and strength estimates


def rep_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staged_sets(spark, data_dir)
    return habits.rep_prs(staged, marts.fct_pr_tracker(marts.fct_workout_session(staged)))


def estimated_one_rep_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.estimated_one_rep_max(staged_sets(spark, data_dir))


def weekly_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks against a plan of four training days, one for each day type."""
    return habits.weekly_adherence(staged_sets(spark, data_dir), REPORT_DATE)


def body_weight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks of more than a week between weigh-ins, for reminder lists."""
    return habits.body_weight_gaps(staged_weights(spark, data_dir), REPORT_DATE)


# ---------------------------------------------------------------- uploads and loads


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_uploads.parse_uploads(tables.uploads(spark, data_dir))


def upload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_plan.upload_checks(tables.uploads(spark, data_dir)).select(*uploads_plan.CHECK_COLUMNS)


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing typing, written to the ``quarantine_upload_rejects`` table."""
    typed = uploads_plan.typed_records(csv_uploads.parse_uploads(tables.uploads(spark, data_dir)))
    return _materialize(spark, data_dir, "quarantine_upload_rejects", uploads_plan.upload_rejects(typed))


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload adds to, takes from or edits in the athlete's previous upload of its kind."""
    return uploads_plan.upload_changes(tables.uploads(spark, data_dir), parse_uploads(spark, data_dir))


def _apply(spark: SparkSession, data_dir: str, kind: str, raw: DataFrame, table: str) -> DataFrame:
    store = TableStore.for_data(spark, data_dir)
    uploads = tables.uploads(spark, data_dir)
    new_raw, _ = uploads_plan.apply_uploads(raw, uploads, kind, *uploads_plan.store_parsed(store, uploads))
    store.write(table, new_raw)
    return store.read(table)


def apply_workout_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw workout table from each athlete's latest loadable upload; outcomes recorded."""
    return _apply(spark, data_dir, "workout_log", tables.workout_sets(spark, data_dir), "raw_workout_log")


def apply_weight_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw weigh-in table from each athlete's latest loadable upload; outcomes recorded."""
    return _apply(spark, data_dir, "weight_log", tables.weigh_ins(spark, data_dir), "raw_weight_log")


def append_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw workout rows plus every loadable workout upload, appended without rewriting.

    The given raw table is registered as the base version (not copied) and
    the typed upload records are appended as one new segment.
    """
    store = TableStore.for_data(spark, data_dir)
    store.register("raw_workout_log_appended", tables.table_path(data_dir, "workout_sets"))
    store.append("raw_workout_log_appended", uploads_plan.loadable_records(*uploads_plan.store_parsed(store, tables.uploads(spark, data_dir))))
    columns = [f.name for f in schemas.WORKOUT_SETS.fields]
    return store.read("raw_workout_log_appended").select(*columns)


# ---------------------------------------------------------------- merges, refresh, export


def _split_by_entry(raw: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    at = F.col("entered_at")
    stamp = F.lit(cutoff.isoformat()).cast("timestamp")
    return raw.where(at < stamp), raw.where(at >= stamp)


def incremental_session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session mart of rows entered before the cut-off, then merge the later rows into it."""
    store = TableStore.for_data(spark, data_dir, area="merge")
    raw = tables.workout_sets(spark, data_dir)
    before, after = map(staging.stg_workout_log, _split_by_entry(raw, MERGE_CUTOFF))
    path = f"{store.root}/sessions-{uuid.uuid4().hex}"
    buckets.write_buckets(marts.fct_workout_session(before), path, SERIES_KEYS)
    incremental.merge_sessions(store, path, staging.stg_workout_log(raw), after)
    return buckets.read_buckets(spark, path)


def incremental_pr_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the PR tracker of rows entered before the cut-off, then rebuild only the series later rows touch."""
    store = TableStore.for_data(spark, data_dir, area="merge")
    raw = tables.workout_sets(spark, data_dir)
    before, after = map(staging.stg_workout_log, _split_by_entry(raw, MERGE_CUTOFF))
    path = f"{store.root}/records-{uuid.uuid4().hex}"
    buckets.write_buckets(marts.fct_pr_tracker(marts.fct_workout_session(before)), path, SERIES_KEYS)
    incremental.merge_pr_tracker(store, path, sessions(spark, data_dir), after)
    return buckets.read_buckets(spark, path)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into both raw tables, then rebuild staging and marts; returns row counts."""
    store = TableStore.for_data(spark, data_dir, area="refresh")
    return refresh.refresh_all(
        spark, store, tables.workout_sets(spark, data_dir), tables.weigh_ins(spark, data_dir), tables.uploads(spark, data_dir)
    )


def export_reports_json(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, day_type: str = "all", search: str = "", ordered: bool = False
) -> DataFrame:
    """Write the five endpoint reports as JSON folders; returns records written per report.

    ``day_type`` and ``search`` filter the set log.  With ``ordered`` each report's
    files hold its rows in serving order, at the price of a sort.
    """
    store = TableStore.for_data(spark, data_dir, area="export")
    # Three reports read the sessions, so they are put together once.
    store.write("sessions", sessions(spark, data_dir))
    trained = store.read("sessions")
    reports_by_name = {
        "weight_trend": weight_trend(spark, data_dir),
        "session_report": reports.session_report(trained),
        "progress_report": reports.progress_report(trained, as_of),
        "summary_stats": reports.summary_stats(staged_weights(spark, data_dir), trained, as_of),
        "set_log": reports.set_log(staged_sets(spark, data_dir), day_type=day_type, search=search),
    }
    if ordered:
        reports_by_name = {name: export.in_serving_order(name, df) for name, df in reports_by_name.items()}
    return export.export_reports(spark, store.root, reports_by_name)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both session marts in reading order, and write the dashboard's responses in serving order."""
    store = TableStore.for_data(spark, data_dir, area="dashboard")
    store.write("fct_workout_session", dashboard.ordered_sessions(staged_sets(spark, data_dir)))
    trained = store.read("fct_workout_session")
    store.write("fct_pr_tracker", dashboard.ordered_records(trained))
    served = {
        "weight_trend": weight_trend(spark, data_dir),
        "session_report": reports.session_report(trained),
        "progress_report": reports.progress_report(trained, REPORT_DATE),
        "set_log": reports.set_log(staged_sets(spark, data_dir)),
    }
    return dashboard.publish(spark, store, served)


def unify_exercise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR history with near-identical exercise spellings under one name; the mapping is stored for review."""
    store = TableStore.for_data(spark, data_dir)
    staged = staged_sets(spark, data_dir)
    store.write("exercise_names", names.unified_names(staged, analytics.exercise_name_clusters(staged)))
    renamed = names.rename_exercises(staged, store.read("exercise_names"))
    return marts.fct_pr_tracker(marts.fct_workout_session(renamed))


def export_athlete_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw rows as CSV logs, a folder for each athlete, and return the records read back from them."""
    folder = f"{TableStore.for_data(spark, data_dir, area='export').root}/logs-{uuid.uuid4().hex}"
    csv_folder.write_logs(tables.workout_sets(spark, data_dir), "workout_log", folder)
    csv_folder.write_logs(tables.weigh_ins(spark, data_dir), "weight_log", folder)
    written = csv_folder.read_folder(spark, folder, csv_folder.WRITTEN_LOGS)
    return written.select(
        "athlete_id",
        "kind",
        casting.date_value(F.col("date")).alias("date"),
        "day_type",
        "exercise",
        "side",
        casting.int_value(F.col("set_number")).alias("set_number"),
        casting.decimal_value(F.col("weight_lbs"), 6).alias("weight_lbs"),
        casting.int_value(F.col("reps")).alias("reps"),
    )
