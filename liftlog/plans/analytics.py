"""Training and body-weight analytics over the staged relations and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.dates import as_date_literal, days_between, month_start, week_start
from liftlog.operators import valuecounts
from liftlog.operators.components import connected_components
from liftlog.operators.fuzzy import edit_distance_links
from liftlog.operators.series import SERIES_KEYS
from liftlog.sources.store import shared_work_dir


def weekly_volume(sessions: DataFrame) -> DataFrame:
    """Weekly load per athlete and day type (weeks start on Monday)."""
    return (
        sessions.withColumn("week_start", week_start(F.col("logged_date")))
        .groupBy("athlete_id", "week_start", "day_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("sets_completed").cast("bigint").alias("sets"),
            F.sum("total_reps").cast("bigint").alias("total_reps"),
            F.sum("total_volume_lbs").cast("decimal(38,2)").alias("volume_lbs"),
        )
    )


def monthly_summary(history: DataFrame) -> DataFrame:
    """Monthly overview per athlete from the PR history (sessions with their PR flags).

    Weight PRs count only sessions beating an earlier best, not first sessions.
    """
    return (
        history.withColumn("month_start", month_start(F.col("logged_date")))
        .groupBy("athlete_id", "month_start")
        .agg(
            F.count_distinct("logged_date").alias("training_days"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("total_volume_lbs").cast("decimal(38,2)").alias("volume_lbs"),
            F.count_if(F.col("is_weight_pr") & F.col("prev_best_weight_lbs").isNotNull()).alias("weight_prs"),
        )
    )


def side_imbalance(sessions: DataFrame) -> DataFrame:
    """Left-versus-right top weight on days both sides of an exercise were trained."""
    side = F.col("side")
    w = F.col("max_weight_lbs")
    per_day = (
        sessions.where(side.isin("left", "right"))
        .groupBy("athlete_id", "logged_date", "exercise")
        .agg(
            F.max(F.when(side == "left", w)).alias("left_max_lbs"),
            F.max(F.when(side == "right", w)).alias("right_max_lbs"),
            F.count_if(side == "left").alias("_l"),
            F.count_if(side == "right").alias("_r"),
        )
        .where((F.col("_l") > 0) & (F.col("_r") > 0))
    )
    diff = (F.col("left_max_lbs") - F.col("right_max_lbs")).cast("decimal(7,2)")
    return per_day.select(
        "athlete_id",
        "logged_date",
        "exercise",
        "left_max_lbs",
        "right_max_lbs",
        diff.alias("diff_lbs"),
        F.when(diff < 0, F.lit("left")).when(diff > 0, F.lit("right")).when(diff == 0, F.lit("even")).alias(
            "weaker_side"
        ),
    )


def compliance_by_exercise(sessions: DataFrame) -> DataFrame:
    """Per series: sessions in the rep range, out of it, unknown, and with all sets completed."""
    r = F.col("all_sets_in_rep_range")
    return sessions.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(r).alias("in_range_sessions"),
        F.count_if(~r).alias("out_of_range_sessions"),
        F.count_if(r.isNull()).alias("unknown_range_sessions"),
        F.count_if(F.col("completed_all_sets")).alias("completed_sessions"),
    )


def exercise_popularity(sessions: DataFrame) -> DataFrame:
    """Per exercise across all athletes: distinct athletes, sessions, volume and date span."""
    return sessions.groupBy("exercise").agg(
        F.count_distinct("athlete_id").alias("athletes"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_volume_lbs").cast("decimal(38,2)").alias("volume_lbs"),
        F.min("logged_date").alias("first_date"),
        F.max("logged_date").alias("last_date"),
    )


def current_bests(sessions: DataFrame) -> DataFrame:
    """Best weight of each series and the first date it was reached."""
    w = F.col("max_weight_lbs")
    best = F.max(F.when(w.isNotNull(), F.struct(w.alias("w"), (-F.unix_date("logged_date")).alias("neg_day"))))
    agg = sessions.groupBy(*SERIES_KEYS).agg(
        best.alias("_best"),
        F.count(F.lit(1)).alias("sessions"),
        F.max("logged_date").alias("last_session_date"),
    )
    return agg.select(
        *SERIES_KEYS,
        F.col("_best.w").alias("best_weight_lbs"),
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("first_best_date"),
        "sessions",
        "last_session_date",
    )


def strength_percentile(bests: DataFrame) -> DataFrame:
    """Where each athlete's best stands among peers with the same exercise and side.

    ``pct_rank = (r - 1) / (peers - 1)`` with ``r`` = 1 + peers strictly
    lower; 0 for a lone athlete.  Ranks come from counts per distinct best
    weight, so a popular exercise is never sorted athlete by athlete in one
    task.
    """
    kept = bests.where(F.col("best_weight_lbs").isNotNull() & (F.col("best_weight_lbs") > 0))
    vc = valuecounts.value_counts(kept, ["exercise", "side"], "best_weight_lbs").drop("value_rows")
    joined = valuecounts.null_safe_join(kept, vc, ["exercise", "side", "best_weight_lbs"])
    peers = F.col("group_rows")
    return joined.select(
        "athlete_id",
        "exercise",
        "side",
        "best_weight_lbs",
        peers.alias("peers"),
        F.when(peers == 1, F.lit(0.0))
        .otherwise(F.col("rows_below").cast("double") / (peers - 1).cast("double"))
        .alias("pct_rank"),
    )


def pr_leaderboard(sessions: DataFrame, top: int = 10) -> DataFrame:
    """Top athletes per exercise by heaviest weight ever logged; ties share a place.

    ``rank() <= top`` is planned as a group limit, so each task keeps only
    its local top rows per exercise before the shuffle.
    """
    best = (
        sessions.groupBy("exercise", "athlete_id")
        .agg(F.max("max_weight_lbs").alias("best_lbs"))
        .where(F.col("best_lbs").isNotNull() & (F.col("best_lbs") > 0))
    )
    place = F.rank().over(Window.partitionBy("exercise").orderBy(F.col("best_lbs").desc()))
    return best.withColumn("place", place.cast("int")).where(F.col("place") <= top)


def weight_change_windows(staged_weights: DataFrame, as_of=None, spans=(7, 30, 90)) -> DataFrame:
    """Body-weight change over trailing spans of days, as of a date.

    ``weight_at(c)`` is the heaviest reading on the latest date on or
    before ``c``: the ``max`` of a ``(date, weight)`` struct among rows up
    to ``c``, so the whole job is one aggregation per athlete.
    """
    as_of = as_date_literal(as_of)
    d = F.col("logged_date")
    point = F.struct(d.alias("d"), F.col("weight_lbs").alias("w"))
    aggs = [F.max(F.when(d <= as_of, point)).alias("_now")]
    aggs += [F.max(F.when(d <= F.date_sub(as_of, n), point)).alias(f"_at{n}") for n in spans]
    agg = staged_weights.where(d <= as_of).groupBy("athlete_id").agg(*aggs)
    latest = F.col("_now.w")
    return agg.select(
        "athlete_id",
        F.col("_now.d").alias("latest_date"),
        latest.alias("latest_lbs"),
        *[(latest - F.col(f"_at{n}.w")).cast("decimal(6,2)").alias(f"change_{n}") for n in spans],
    )


def weight_vs_volume_weekly(staged_weights: DataFrame, sessions: DataFrame) -> DataFrame:
    """Weekly mean body weight beside weekly training days and volume."""
    weights = (
        staged_weights.withColumn("week_start", week_start(F.col("logged_date")))
        .groupBy("athlete_id", "week_start")
        .agg(F.sum("weight_lbs").alias("_wsum"), F.count(F.lit(1)).alias("weigh_ins"))
    )
    training = (
        sessions.withColumn("week_start", week_start(F.col("logged_date")))
        .groupBy("athlete_id", "week_start")
        .agg(
            F.count_distinct("logged_date").alias("training_days"),
            F.sum("total_volume_lbs").cast("decimal(38,2)").alias("volume_lbs"),
        )
    )
    joined = weights.join(training, ["athlete_id", "week_start"], "full")
    return joined.select(
        "athlete_id",
        "week_start",
        F.try_divide(F.col("_wsum"), F.col("weigh_ins")).cast("double").alias("avg_weight_lbs"),
        F.coalesce(F.col("weigh_ins"), F.lit(0)).cast("bigint").alias("weigh_ins"),
        F.coalesce(F.col("training_days"), F.lit(0)).cast("bigint").alias("training_days"),
        "volume_lbs",
    )


def athlete_last_activity(staged_sets: DataFrame, staged_weights: DataFrame, as_of=None) -> DataFrame:
    """Last training day and last weigh-in on or before a date, and days since each."""
    as_of = as_date_literal(as_of)
    sets = (
        staged_sets.where(F.col("logged_date") <= as_of)
        .groupBy("athlete_id")
        .agg(F.max("logged_date").alias("last_set_date"))
    )
    weights = (
        staged_weights.where(F.col("logged_date") <= as_of)
        .groupBy("athlete_id")
        .agg(F.max("logged_date").alias("last_weigh_in_date"))
    )
    joined = sets.join(weights, "athlete_id", "full")
    return joined.select(
        "athlete_id",
        "last_set_date",
        "last_weigh_in_date",
        days_between(as_of, F.col("last_set_date")).alias("days_since_set"),
        days_between(as_of, F.col("last_weigh_in_date")).alias("days_since_weigh_in"),
    )


def daily_training_summary(sessions: DataFrame) -> DataFrame:
    """One line per athlete and training day."""
    return sessions.groupBy("athlete_id", "logged_date").agg(
        F.array_sort(F.collect_set("day_type")).alias("day_types"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("sets_completed").cast("bigint").alias("sets"),
        F.sum("total_volume_lbs").cast("decimal(38,2)").alias("volume_lbs"),
    )


def training_blocks(staged_sets: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Blocks of continuous training, split where consecutive training days are more than a week apart.

    The window runs over one row per athlete and training date (bounded by
    the calendar), after a partial count of sets per date.
    """
    days = staged_sets.groupBy("athlete_id", "logged_date").agg(F.count(F.lit(1)).alias("_sets"))
    w = Window.partitionBy("athlete_id").orderBy("logged_date")
    gap = F.datediff(F.col("logged_date"), F.lag("logged_date").over(w))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    numbered = starts.withColumn("block_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("athlete_id", "block_no").agg(
        F.min("logged_date").alias("block_start"),
        F.max("logged_date").alias("block_end"),
        F.count(F.lit(1)).alias("training_days"),
        F.sum("_sets").cast("bigint").alias("sets"),
    ).withColumn("block_no", F.col("block_no").cast("int"))


def approx_athletes_by_exercise(staged_sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct athletes per exercise, with exact set counts."""
    return staged_sets.groupBy("exercise").agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("athletes_est"),
        F.count(F.lit(1)).alias("sets"),
    )


def approx_weekly_active_athletes(staged_sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct athletes who trained in each week."""
    return (
        staged_sets.withColumn("week_start", week_start(F.col("logged_date")))
        .groupBy("week_start")
        .agg(F.approx_count_distinct("athlete_id", rsd).cast("double").alias("athletes_est"))
    )


def approx_weight_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session top weight per exercise.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    about ``1 / accuracy``) and returns values that occur in the data.
    """
    w = F.col("max_weight_lbs").cast("double")
    agg = (
        sessions.where(F.col("max_weight_lbs").isNotNull())
        .groupBy("exercise")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(w, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    )
    return agg.select("exercise", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def body_weight_trend_fit(staged_weights: DataFrame) -> DataFrame:
    """Least-squares line of weight on day number per athlete (at least two distinct dates).

    Uses Spark's streaming regression aggregates, which merge partial
    moments map-side; r2 is NULL when every weight is equal.
    """
    x = F.unix_date("logged_date").cast("double")
    y = F.col("weight_lbs").cast("double")
    agg = staged_weights.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_icpt"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
        F.min("logged_date").alias("_d0"),
        F.max("logged_date").alias("_d1"),
    ).where(F.col("_d0") < F.col("_d1"))
    return agg.select(
        "athlete_id",
        "points",
        (F.col("_slope") * 7).alias("lbs_per_week"),
        (F.col("_icpt") + F.col("_slope") * F.unix_date("_d1").cast("double")).alias("fitted_last_lbs"),
        F.when(F.col("_vy") == 0, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"),
    )


def volume_prs(history: DataFrame) -> DataFrame:
    """Sessions whose total volume beats every earlier session of the series."""
    v = F.col("total_volume_lbs")
    prev = F.col("prev_best_volume_lbs")
    return history.where(v.isNotNull() & prev.isNotNull() & (v > prev)).select(
        "athlete_id",
        "logged_date",
        "exercise",
        "side",
        "total_volume_lbs",
        "prev_best_volume_lbs",
        (v - prev).cast("decimal(28,2)").alias("volume_increase_lbs"),
    )


def sessions_since_weight_pr(history: DataFrame) -> DataFrame:
    """Per series: the last weight-PR session and how many sessions followed it."""
    pos = F.col("series_position")
    agg = history.groupBy(*SERIES_KEYS).agg(
        F.max(F.when(F.col("is_weight_pr"), F.struct(pos.alias("p"), F.col("logged_date").alias("d")))).alias("_pr"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return agg.select(
        *SERIES_KEYS,
        F.col("_pr.d").alias("last_pr_date"),
        (F.col("sessions") - F.col("_pr.p")).cast("bigint").alias("sessions_since_pr"),
        "sessions",
    )


def exercise_name_clusters(staged_sets: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group normalised exercise spellings linked by edit distance <= 2 (links chain).

    Each name's cluster is the smallest name of its connected component.
    """
    shared_work_dir(staged_sets.sparkSession)
    # Stored once: the names are read again for the links and after the last round.
    names = staged_sets.select(F.col("exercise").alias("name")).distinct().checkpoint()
    links = edit_distance_links(names, "name", max_distance)
    labels = connected_components(names.select(F.col("name").alias("id")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("exercise"), F.col("component").alias("cluster"), "cluster_size"
    )
