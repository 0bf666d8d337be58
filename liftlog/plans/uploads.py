"""Loading uploaded CSV files into the raw tables.

Records are typed by one set of rules (``liftlog.functions.casting``); an
upload loads only if every record passes.  Loads replace an athlete's rows
with the athlete's latest loadable upload, or append every loadable upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions import casting
from liftlog.schemas import TEXT_LIMITS, WEIGH_INS, WORKOUT_LOG_COLUMNS, WORKOUT_SETS
from liftlog.sources.csv_uploads import parse_uploads
from liftlog.sources.store import TableStore

# Decimal precision of the weight column of each raw table (both keep cents).
WEIGHT_PRECISION = {"workout_log": 6, "weight_log": 5}


def typed_records(records: DataFrame) -> DataFrame:
    """Records with their typed values, per-column validity and the list of failing columns."""
    c = F.col
    is_workout = c("kind") == F.lit("workout_log")
    weight_value = F.when(is_workout, casting.decimal_value(c("weight_lbs"), 6)).otherwise(
        casting.decimal_value(c("weight_lbs"), 5).cast("decimal(6,2)")
    )
    checks = {
        "date": casting.date_ok(c("date")),
        "day_type": casting.text_ok(c("day_type"), TEXT_LIMITS["day_type"]),
        "exercise": casting.text_ok(c("exercise"), TEXT_LIMITS["exercise"]),
        "side": casting.text_ok(c("side"), TEXT_LIMITS["side"]),
        "set_number": casting.int_ok(c("set_number")),
        "weight_lbs": c("weight_lbs").isNull() | weight_value.isNotNull(),
        "reps": casting.int_ok(c("reps")),
    }
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))
    return records.select(
        "*",
        casting.date_value(c("date")).alias("t_date"),
        casting.text_value(c("day_type"), TEXT_LIMITS["day_type"]).alias("t_day_type"),
        casting.text_value(c("exercise"), TEXT_LIMITS["exercise"]).alias("t_exercise"),
        casting.text_value(c("side"), TEXT_LIMITS["side"]).alias("t_side"),
        casting.int_value(c("set_number")).alias("t_set_number"),
        weight_value.alias("t_weight_lbs"),
        casting.int_value(c("reps")).alias("t_reps"),
        failed.alias("failed_columns"),
    ).withColumn("is_bad", F.size("failed_columns") > 0)


def upload_checks(uploads: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Per distinct upload: records, failing records, the first failing record and whether it loads."""
    distinct = uploads.dropDuplicates(["upload_id"]).select("upload_id", "athlete_id", "kind", "uploaded_at")
    if typed is None:
        typed = typed_records(parse_uploads(uploads))
    per_upload = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_bad").alias("bad_records"),
        F.min(F.when(F.col("is_bad"), F.col("record_no"))).alias("first_bad_record"),
    )
    joined = distinct.join(per_upload, "upload_id", "left")
    return joined.select(
        "upload_id",
        "athlete_id",
        "kind",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("bad_records"), F.lit(0)).cast("bigint").alias("bad_records"),
        F.col("first_bad_record").cast("int").alias("first_bad_record"),
        (F.coalesce(F.col("bad_records"), F.lit(0)) == 0).alias("passes"),
        "uploaded_at",
    )


CHECK_COLUMNS = ("upload_id", "athlete_id", "kind", "records", "bad_records", "first_bad_record", "passes")


def store_parsed(store: TableStore, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and type every upload once: its records and outcomes, stored in ``upload_records`` and ``upload_outcomes``."""
    store.write("upload_records", typed_records(parse_uploads(uploads)))
    typed = store.read("upload_records")
    store.write("upload_outcomes", upload_checks(uploads, typed))
    return typed, store.read("upload_outcomes")


def upload_rejects(typed: DataFrame) -> DataFrame:
    """Every record that fails typing, its text unchanged and the failing columns in column order."""
    return typed.where(F.col("is_bad")).select(
        "upload_id", "athlete_id", "kind", "record_no", *WORKOUT_LOG_COLUMNS, "failed_columns"
    )


def loaded_rows(typed: DataFrame, uploads_meta: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the given uploads in the raw table's layout (plus ``upload_id``), entered at upload time."""
    rows = typed.join(uploads_meta.select("upload_id", "uploaded_at"), "upload_id")
    if kind == "workout_log":
        return rows.select(
            "upload_id",
            "athlete_id",
            F.col("t_date").alias("date"),
            F.col("t_day_type").alias("day_type"),
            F.col("t_exercise").alias("exercise"),
            F.col("t_side").alias("side"),
            F.col("t_set_number").alias("set_number"),
            F.col("t_weight_lbs").cast("decimal(6,2)").alias("weight_lbs"),
            F.col("t_reps").alias("reps"),
            F.col("uploaded_at").alias("entered_at"),
        )
    return rows.select(
        "upload_id",
        "athlete_id",
        F.col("t_date").alias("date"),
        F.col("t_weight_lbs").cast("decimal(5,2)").alias("weight_lbs"),
        F.col("uploaded_at").alias("entered_at"),
    )


def latest_loadable(checks: DataFrame, kind: str) -> DataFrame:
    """Each athlete's latest passing upload of a kind (by upload time, ties to the larger id)."""
    best = (
        checks.where(F.col("passes") & (F.col("kind") == F.lit(kind)))
        .groupBy("athlete_id")
        .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_b"))
    )
    return best.select("athlete_id", F.col("_b.upload_id").alias("upload_id"), F.col("_b.uploaded_at").alias("uploaded_at"))


def apply_uploads(
    raw: DataFrame, uploads: DataFrame, kind: str, typed: DataFrame | None = None, checks: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replace each athlete's raw rows with their latest loadable upload of ``kind``.

    Returns ``(new_raw_table, checks)``.  Athletes without a loadable upload
    keep their rows exactly; nothing is deduplicated, trimmed or dropped.
    ``typed`` and ``checks`` may be passed in when already computed (for
    example read back from a stored table) so files are parsed once.
    """
    if typed is None:
        typed = typed_records(parse_uploads(uploads))
    if checks is None:
        checks = upload_checks(uploads, typed)
    chosen = latest_loadable(checks, kind)
    new_rows = loaded_rows(typed.join(chosen.select("upload_id"), "upload_id", "left_semi"), chosen, kind)
    kept = raw.join(chosen.select("athlete_id"), "athlete_id", "left_anti")
    schema = WORKOUT_SETS if kind == "workout_log" else WEIGH_INS
    columns = [f.name for f in schema.fields]
    return kept.select(*columns).unionByName(new_rows.select(*columns)), checks


def loadable_records(typed: DataFrame, checks: DataFrame, kind: str = "workout_log") -> DataFrame:
    """Typed rows of every distinct passing upload of ``kind``, repeats kept; ``checks`` are the outcomes of the uploads."""
    passing = checks.where(F.col("passes") & (F.col("kind") == F.lit(kind))).select("upload_id", "uploaded_at")
    rows = loaded_rows(typed.join(passing.select("upload_id"), "upload_id", "left_semi"), passing, kind)
    schema = WORKOUT_SETS if kind == "workout_log" else WEIGH_INS
    return rows.select(*[f.name for f in schema.fields])


def upload_changes(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose number of copies differs between an upload and the athlete's previous one of its kind.

    ``records`` are the parsed records of ``uploads``.  Records are compared as
    text; an edited record shows as one lost and one added.  Each record is
    counted once and dealt to its own upload and to the next, so files are parsed once.
    """
    in_order = Window.partitionBy("athlete_id", "kind").orderBy("uploaded_at", "upload_id")
    neighbours = uploads.dropDuplicates(["upload_id"]).select(
        "upload_id", F.lag("upload_id").over(in_order).alias("previous"), F.lead("upload_id").over(in_order).alias("next")
    )
    key = ["athlete_id", "kind", *WORKOUT_LOG_COLUMNS]
    copies = records.groupBy("upload_id", *key).agg(F.count(F.lit(1)).alias("copies"))

    def side(upload, previous, before, now):
        return F.struct(upload.alias("upload_id"), previous.alias("previous_upload_id"), before.alias("before"), now.alias("now"))

    own = side(F.col("upload_id"), F.col("previous"), F.lit(0).cast("long"), F.col("copies"))
    following = side(F.col("next"), F.col("upload_id"), F.col("copies"), F.lit(0).cast("long"))
    dealt = copies.join(neighbours, "upload_id").select(*key, F.inline(F.array(own, following)))
    return (
        dealt.where(F.col("upload_id").isNotNull() & F.col("previous_upload_id").isNotNull())
        .groupBy("upload_id", "previous_upload_id", *key)
        .agg(F.sum("before").alias("copies_before"), F.sum("now").alias("copies_now"))
        .where(F.col("copies_before") != F.col("copies_now"))
    )
