"""Training habits and strength estimates: rep records, weekly adherence, one-rep maxima and weigh-in gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.operators.series import SERIES_KEYS, series_order
from liftlog.plans.marts import SESSION_KEYS


def rep_prs(staged: DataFrame, tracker: DataFrame) -> DataFrame:
    """For every weight used in an exercise series: the most reps of one set, and when they were first reached.

    ``weight_pr_date`` is the date on which the weight itself was a PR, NULL if it never was.
    """
    best = (
        staged.where(F.col("weight_lbs").isNotNull() & F.col("reps").isNotNull())
        .groupBy(*SERIES_KEYS, "weight_lbs")
        # The smallest of (fewer than none, date) is the most reps on their earliest date.
        .agg(F.min(F.struct((-F.col("reps")).alias("minus_reps"), "logged_date")).alias("best"))
    )
    prs = tracker.where(F.col("is_weight_pr")).select(
        *[F.col(c).alias(f"pr_{c}") for c in SERIES_KEYS], "max_weight_lbs", F.col("logged_date").alias("weight_pr_date")
    )
    same = F.col("weight_lbs") == F.col("max_weight_lbs")
    for c in SERIES_KEYS:
        same &= F.col(c).eqNullSafe(F.col(f"pr_{c}"))
    return best.join(prs, same, "left").select(
        *SERIES_KEYS,
        "weight_lbs",
        (-F.col("best.minus_reps")).alias("best_reps"),
        F.col("best.logged_date").alias("first_reached"),
        "weight_pr_date",
    )


def estimated_one_rep_max(staged: DataFrame) -> DataFrame:
    """Epley's estimate per session, and its best so far in the exercise series.

    A set of one rep counts as it is; sets without weight or reps have no estimate.
    """
    weight = F.col("weight_lbs").cast("double")
    estimate = F.when(F.col("reps") == 1, weight).when(F.col("reps") > 1, weight * (1 + F.col("reps") / 30))
    so_far = series_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        staged.groupBy(*SESSION_KEYS)
        .agg(F.max(estimate).alias("est_1rm_lbs"))
        .select("athlete_id", "logged_date", "day_type", "exercise", "side", "est_1rm_lbs", F.max("est_1rm_lbs").over(so_far).alias("best_1rm_lbs"))
    )


def weekly_adherence(staged: DataFrame, as_of: dt.date | str, planned_days: int = 4) -> DataFrame:
    """Training days of every week against the plan, with the running streak of weeks on plan.

    Weeks start on Monday and run from an athlete's first training day to the
    last one up to ``as_of``; weeks without training are off plan unless nothing is planned.
    """
    week = F.trunc("logged_date", "week")
    trained = (
        staged.where(F.col("logged_date") <= F.lit(as_of).cast("date"))
        .select("athlete_id", "logged_date")
        .distinct()
        .groupBy("athlete_id", week.alias("trained_week"))
        .agg(F.count("*").alias("days"))
    )
    by_week = Window.partitionBy("athlete_id").orderBy("trained_week")
    # Each trained week also stands for the empty weeks up to the next one.
    last = F.coalesce(F.date_sub(F.lead("trained_week").over(by_week), 7), F.col("trained_week"))
    weeks = trained.withColumn("last", last).select(
        "athlete_id", "trained_week", "days", F.explode(F.expr("sequence(trained_week, last, interval 7 days)")).alias("week_start")
    )
    days = F.when(F.col("week_start") == F.col("trained_week"), F.col("days")).otherwise(F.lit(0)).cast("long")
    judged = weeks.select("athlete_id", "week_start", days.alias("training_days"), F.lit(planned_days).cast("int").alias("planned_days"))
    judged = judged.withColumn("on_plan", F.col("training_days") >= F.col("planned_days"))
    so_far = Window.partitionBy("athlete_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_off = F.max(F.when(~F.col("on_plan"), F.col("week_start"))).over(so_far)
    before_first = F.date_sub(F.min("week_start").over(so_far), 7)
    streak = F.datediff("week_start", F.coalesce(last_off, before_first)) / 7
    return judged.withColumn("streak_weeks", streak.cast("long"))


def body_weight_gaps(staged: DataFrame, as_of: dt.date | str, max_days: int = 7) -> DataFrame:
    """Runs of more than ``max_days`` days without a weigh-in, the one still open on ``as_of`` included."""
    until = F.lit(as_of).cast("date")
    dates = staged.where(F.col("logged_date") <= until).select("athlete_id", "logged_date").distinct()
    following = F.lead("logged_date").over(Window.partitionBy("athlete_id").orderBy("logged_date"))
    gaps = dates.withColumn("following", following).select(
        "athlete_id",
        F.date_add("logged_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("following", 1), until).alias("gap_end"),
        F.col("following").isNull().alias("is_open"),
    )
    days = F.datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("days", days).where(F.col("days") > max_days).select("athlete_id", "gap_start", "gap_end", "days", "is_open")
