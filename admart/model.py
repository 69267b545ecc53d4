"""Data model of the ad-delivery warehouse: input schemas, dimension keys and code lists.

The warehouse turns two raw logs into day-partitioned tables:

* the session log, one row per funnel stage a delivery session reached, and
* the action log, one row per user action.

Every table carries ``bdp_day`` (a ``yyyy-MM-dd`` string), the unit of loading,
aggregation and overwrite.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAY = "bdp_day"

# Session log as loaded: nine columns, all nullable except the day.
SESSION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField("release_status", T.StringType()),
        T.StructField("device_num", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("channels", T.StringType()),
        T.StructField("exts", T.StringType()),
        T.StructField("ct", T.LongType()),
        T.StructField(DAY, T.StringType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION_LOG_SCHEMA.fields]

# A late batch of session rows: the log's columns plus the arrival time.
LATE_BATCH_SCHEMA = T.StructType(SESSION_LOG_SCHEMA.fields + [T.StructField("load_ts", T.TimestampType())])

# Action log as loaded: every column is text.
ACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("users", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_target", T.StringType()),
        T.StructField("ct", T.StringType()),
        T.StructField(DAY, T.StringType()),
    ]
)
ACTION_COLUMNS = [f.name for f in ACTION_LOG_SCHEMA.fields]

# Raw landing lines of the action log, one row per text line.
ACTION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGES_SCHEMA = T.StructType(
    [
        T.StructField("release_status", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_desc", T.StringType()),
    ]
)

AGE_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("age_range", T.StringType()),
        T.StructField("min_age", T.IntegerType()),
        T.StructField("max_age", T.IntegerType()),
        T.StructField("range_desc", T.StringType()),
    ]
)

# Accounts signed in on devices.
USER_DEVICES_SCHEMA = T.StructType(
    [
        T.StructField("device_num", T.StringType()),
        T.StructField("users", T.StringType()),
        T.StructField("bound_ct", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "release_session_log": SESSION_LOG_SCHEMA,
    "release_session_late": LATE_BATCH_SCHEMA,
    "user_action_log": ACTION_LOG_SCHEMA,
    "action_log_lines": ACTION_LINES_SCHEMA,
    "release_stages": STAGES_SCHEMA,
    "age_ranges": AGE_RANGES_SCHEMA,
    "user_devices": USER_DEVICES_SCHEMA,
}

# Channel key: where a customer or exposure came from.
CHANNEL_KEY = ["sources", "channels", "device_type"]
# Segment key: the channel key plus demographics from the payload.
SEGMENT_KEY = CHANNEL_KEY + ["age_range", "gender", "area_code"]

# Funnel stage codes.
STAGE_NON_TARGET = "00"
STAGE_TARGET = "01"
STAGE_BID = "02"
STAGE_EXPOSURE = "03"
STAGE_CLICK = "04"
STAGE_ARRIVAL = "05"
STAGE_REGISTRATION = "06"
STAGE_CODES = ["00", "01", "02", "03", "04", "05", "06"]

# Payload keys read from ``exts``, in output order.
PAYLOAD_KEYS = ["idcard", "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid"]

# Age bands: code, lowest and highest age (inclusive). Other ages get band ''.
AGE_BANDS = [("1", 1, 17), ("2", 18, 25), ("3", 26, 35), ("4", 36, 45), ("5", 46, 100)]
NO_AGE_BAND = ""

# Action weights of the activity score; any other action code weighs 0.
ACTION_WEIGHTS = {"01": 1, "02": 2, "03": 2, "04": 3, "05": 5}

# Loyalty tiers: (lowest score, label), highest first; below every bound is basic.
TIER_DIAMOND = "钻石"
TIER_GOLD = "金牌"
TIER_SILVER = "银牌"
TIER_BASIC = "普通"
TIER_THRESHOLDS = [(10000, TIER_DIAMOND), (3000, TIER_GOLD), (1000, TIER_SILVER)]

# Gender labels for odd and even id-card gender digits.
GENDER_MALE = "男"
GENDER_FEMALE = "女"
