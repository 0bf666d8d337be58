"""Raw table schemas, declared text limits and exercise reference lists."""

from pyspark.sql import types as T

# Raw workout log as loaded: one row per logged set, no row key.
WORKOUT_SETS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("day_type", T.StringType(), True),
        T.StructField("exercise", T.StringType(), True),
        T.StructField("side", T.StringType(), True),
        T.StructField("set_number", T.IntegerType(), True),
        T.StructField("weight_lbs", T.DecimalType(6, 2), True),
        T.StructField("reps", T.IntegerType(), True),
        T.StructField("entered_at", T.TimestampType(), False),
    ]
)

# Raw body-weight log: one row per reading.
WEIGH_INS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("weight_lbs", T.DecimalType(5, 2), True),
        T.StructField("entered_at", T.TimestampType(), False),
    ]
)

# Every uploaded CSV file, kept as received.
UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("athlete_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
        T.StructField("content", T.StringType(), False),
    ]
)

RAW_SCHEMAS = {
    "workout_sets": WORKOUT_SETS,
    "weigh_ins": WEIGH_INS,
    "uploads": UPLOADS,
}

# Column lists a CSV upload binds by header name, per upload kind.
WORKOUT_LOG_COLUMNS = ("date", "day_type", "exercise", "side", "set_number", "weight_lbs", "reps")
WEIGHT_LOG_COLUMNS = ("date", "weight_lbs")
UPLOAD_COLUMNS = {"workout_log": WORKOUT_LOG_COLUMNS, "weight_log": WEIGHT_LOG_COLUMNS}

# Declared character limits of the raw workout text columns.
TEXT_LIMITS = {"day_type": 20, "exercise": 100, "side": 10}

# Largest absolute weight each raw table can hold after rounding to cents.
WORKOUT_WEIGHT_MAX = "9999.99"
BODY_WEIGHT_MAX = "999.99"

# Exercises trained one side at a time (exact normalized names).
UNILATERAL_EXERCISES = (
    "single arm row",
    "preacher curl",
    "lateral raise",
    "tricep extension",
    "calf raise",
)

# Exercises programmed with a single set; every other exercise expects two.
SINGLE_SET_EXERCISES = ("incline chest press",)
DEFAULT_EXPECTED_SETS = 2

# Rep range a set must fall in (inclusive) to count as on target.
REP_RANGE = (5, 8)

# Programme day types shown on the dashboard board, in board order.
BOARD_DAY_TYPES = ("pull", "push", "legs", "abs")

# Size of the trailing frame of the body-weight rolling mean, in rows.
ROLLING_ROWS = 7
