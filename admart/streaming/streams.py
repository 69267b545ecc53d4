"""Continuous versions of the warehouse jobs over landing folders.

Each job has three parts:

* a transformation from a streaming DataFrame to a streaming DataFrame,
  written with the same DataFrame code as the batch jobs where possible;
* ``start_*``, which starts the query with its checkpoint and sink and
  returns the running ``StreamingQuery`` (``available_now=True`` processes
  what has arrived and stops, otherwise it keeps running on an interval);
* ``current_*``, which reads the job's output as it stands, as a batch
  DataFrame.

All state lives in the query's checkpoint (Spark's state store, one shard
per shuffle partition, so it spreads over the cluster by key) and every
output is either an exactly-once file sink or an idempotent changelog, so
a job can be stopped and restarted at any point. Late rows are never
dropped: none of these jobs sets a watermark, because every row, however
late, must count in its own day or hour. The price is that state grows with
the distinct keys kept (devices per day and channel, sessions, row digests);
on a cluster, use the RocksDB state store provider so that state lives on
local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admart.functions import action_weight, payload_field, row_digest
from admart.model import (
    ACTION_LINES_SCHEMA,
    ACTION_LOG_SCHEMA,
    CHANNEL_KEY,
    DAY,
    SESSION_COLUMNS,
    SESSION_LOG_SCHEMA,
    STAGE_CLICK,
    STAGE_CODES,
    STAGE_EXPOSURE,
    STAGE_TARGET,
)
from admart.plans import detail, landing, marts
from admart.streaming.sources import (
    append_files,
    latest_values,
    publish_updates,
    read_landing,
)

ROW_DIGEST = "_row_digest"


# Session log -----------------------------------------------------------------

def exposure_rows(sessions: DataFrame) -> DataFrame:
    """Exposure detail rows of a session stream (stateless, one output row per input row)."""
    return detail.exposure_detail(sessions)


def distinct_rows(sessions: DataFrame) -> DataFrame:
    """Each distinct session-log row the first time it is seen; later copies are suppressed."""
    return (
        sessions.select(*SESSION_COLUMNS, row_digest(SESSION_COLUMNS).alias(ROW_DIGEST))
        .dropDuplicates([ROW_DIGEST])
        .select(*SESSION_COLUMNS)
    )


def _rows_and_distinct(rows: DataFrame, keys: list[str], counted: str) -> DataFrame:
    """``rows`` tagged ``first = 0``, plus the first row of each (keys, counted) tagged ``first = 1``.

    Aggregating the union per ``keys`` gives row counts (``first = 0``) and
    exact distinct counts of ``counted`` (``first = 1``) in one stateful
    aggregation, without holding a set of values per group: the
    deduplication state is sharded by the full key like any other state.
    """
    firsts = rows.dropDuplicates([*keys, counted]).withColumn("first", F.lit(1))
    return rows.withColumn("first", F.lit(0)).unionByName(firsts)


def customer_counts(sessions: DataFrame) -> DataFrame:
    """Running distinct customer devices and device rows per day and channel key."""
    rows = sessions.where(F.col("release_status") == STAGE_TARGET).select(DAY, *CHANNEL_KEY, "device_num")
    tagged = _rows_and_distinct(rows, [DAY, *CHANNEL_KEY], "device_num")
    return tagged.groupBy(DAY, *CHANNEL_KEY).agg(
        F.count(F.when(F.col("first") == 1, F.col("device_num"))).alias("user_count"),
        F.count(F.when(F.col("first") == 0, F.col("device_num"))).alias("total_count"),
    )


def hour_of_ct(ct: str = "ct") -> F.Column:
    """Start of the UTC hour of an epoch-millisecond time, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.col(ct) / F.lit(3600000)) * F.lit(3600))


def hourly_exposure_counts(sessions: DataFrame) -> DataFrame:
    """Running exposure rows and distinct devices per event hour and channel key."""
    rows = sessions.where((F.col("release_status") == STAGE_EXPOSURE) & F.col("ct").isNotNull()).select(
        hour_of_ct("ct").alias("hour_start"), *CHANNEL_KEY, "device_num"
    )
    tagged = _rows_and_distinct(rows, ["hour_start", *CHANNEL_KEY], "device_num")
    return tagged.groupBy("hour_start", *CHANNEL_KEY).agg(
        F.count(F.when(F.col("first") == 0, F.lit(1))).alias("exposures"),
        F.count(F.when(F.col("first") == 1, F.col("device_num"))).alias("devices"),
    )


def channel_exposure_rates(sessions: DataFrame) -> DataFrame:
    """Running exposure reach and rate per day and channel key.

    The batch job's one-pass plan is already a valid streaming plan: a
    deduplication of (day, channel key, stage, device) followed by one
    aggregation with conditional counts, then a filter and the rate on the
    aggregated row. Each batch's updated keys carry their new reach and rate.
    """
    return marts.exposure_rate_by_channel_from_log(sessions)


def session_clicks(sessions: DataFrame) -> DataFrame:
    """Running matches of each session's clicks to the exposures that led to them.

    The state of a session is the set of its distinct clicks and exposures, so
    repeated rows change nothing and the order of arrival doesn't matter: when
    an exposure arrives after its click, the session's matches are published
    again with it.
    """
    rows = sessions.where(
        F.col("release_status").isin(STAGE_CLICK, STAGE_EXPOSURE) & F.col("release_session").isNotNull() & F.col("ct").isNotNull()
    )
    is_click = F.col("release_status") == STAGE_CLICK
    state = rows.groupBy("release_session").agg(
        F.collect_set(F.when(is_click, F.col("ct"))).alias("clicks"),
        F.collect_set(F.when(~is_click, F.struct("ct", "sources", "channels"))).alias("exposures"),
    )

    def match(click):
        earlier = F.filter("exposures", lambda e: e["ct"] <= click)
        latest = F.array_max(F.transform(earlier, lambda e: e["ct"]))
        # Of exposures at one time the smallest source, then channel, wins; nulls are smallest.
        shown = F.array_min(F.filter("exposures", lambda e: e["ct"] == latest))
        return F.struct(
            click.alias("click_ct"), shown["ct"].alias("exposure_ct"), (click - shown["ct"]).alias("delay_ms"),
            shown["sources"].alias("sources"), shown["channels"].alias("channels"),
        )

    return state.where(F.size("clicks") > 0).select("release_session", F.transform("clicks", match).alias("matches"))


#: Times a device may see an ad before bidding stops showing it.
FREQUENCY_CAP = 3


def hourly_ad_views(sessions: DataFrame, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Running number of distinct exposures per device, ad and hour, with the hour's first ``cap`` times.

    A device that sees an ad very often has its state spread over its hours;
    the first times of all hours hold the one at which the cap is reached.
    """
    rows = sessions.where(F.col("release_status") == STAGE_EXPOSURE).select(
        "device_num", payload_field("aid").alias("aid"), "release_session", "ct"
    )
    seen = rows.dropna().groupBy("device_num", "aid", F.floor(F.col("ct") / 3600000).alias("hour")).agg(
        F.collect_set(F.struct("ct", "release_session")).alias("seen")
    )
    times = F.transform(F.slice(F.sort_array("seen"), 1, cap), lambda s: s["ct"])
    return seen.select("device_num", "aid", "hour", F.size("seen").cast("long").alias("exposures"), times.alias("first_times"))


def _stage_flag(code: str) -> str:
    return f"stage_{code}"


def session_progress(sessions: DataFrame) -> DataFrame:
    """Running per-session state: a flag per known stage, row count and latest event time."""
    status = F.col("release_status")
    return (
        sessions.where(F.col("release_session").isNotNull())
        .groupBy("release_session")
        .agg(
            *[F.max((status == code).cast("int")).alias(_stage_flag(code)) for code in STAGE_CODES],
            F.count(F.lit(1)).alias("row_count"),
            F.max("ct").alias("last_ct"),
        )
    )


# Action log ------------------------------------------------------------------

def score_updates(actions: DataFrame) -> DataFrame:
    """Running daily score per user: the sum of the weights of the user's actions."""
    return actions.groupBy(DAY, "users").agg(F.sum(action_weight("action")).cast("long").alias("score"))


# Schemas of the published results ------------------------------------------------

CUSTOMER_COUNTS_SCHEMA = T.StructType(
    [T.StructField(DAY, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CHANNEL_KEY]
    + [T.StructField("user_count", T.LongType()), T.StructField("total_count", T.LongType())]
)
HOURLY_EXPOSURES_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CHANNEL_KEY]
    + [T.StructField("exposures", T.LongType()), T.StructField("devices", T.LongType())]
)
SESSION_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("release_session", T.StringType())]
    + [T.StructField(_stage_flag(c), T.IntegerType()) for c in STAGE_CODES]
    + [T.StructField("row_count", T.LongType()), T.StructField("last_ct", T.LongType())]
)
CHANNEL_RATES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CHANNEL_KEY]
    + [T.StructField("exposure_count", T.LongType()), T.StructField("exposure_rates", T.DoubleType())]
    + [T.StructField(DAY, T.StringType())]
)
SESSION_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField("matches", T.ArrayType(T.StructType(
            [T.StructField(c, T.LongType()) for c in ("click_ct", "exposure_ct", "delay_ms")]
            + [T.StructField(c, T.StringType()) for c in ("sources", "channels")]
        ))),
    ]
)
AD_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("device_num", T.StringType()),
        T.StructField("aid", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("exposures", T.LongType()),
        T.StructField("first_times", T.ArrayType(T.LongType())),
    ]
)
SCORES_SCHEMA = T.StructType(
    [T.StructField(DAY, T.StringType()), T.StructField("users", T.StringType()), T.StructField("score", T.LongType())]
)
EXPOSURE_ROWS_SCHEMA = T.StructType([f for f in SESSION_LOG_SCHEMA.fields if f.name in detail.EXPOSURE_DETAIL_COLUMNS])
TYPED_ACTIONS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in landing.ACTION_FIELDS]
    + [T.StructField(DAY, T.StringType())]
)
QUARANTINED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField(DAY, T.StringType()),
    ]
)


# Starting the queries ------------------------------------------------------------

def _sessions(spark, source, name_glob, max_files):
    return read_landing(spark, source, SESSION_LOG_SCHEMA, name_glob, max_files)


def start_exposure_detail(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the exposure rows of arriving session-log files to ``out``, partitioned by day."""
    stream = exposure_rows(_sessions(spark, source, name_glob, max_files))
    return append_files(stream, out, checkpoint, [DAY], available_now)


def start_dedup_sessions(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct session-log row once to ``out``, partitioned by day."""
    stream = distinct_rows(_sessions(spark, source, name_glob, max_files))
    return append_files(stream, out, checkpoint, [DAY], available_now)


def start_customer_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish running channel customer counts to the changelog ``out``."""
    return publish_updates(customer_counts(_sessions(spark, source, name_glob, max_files)), out, checkpoint, available_now)


def start_hourly_exposures(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish running hourly exposure counts to the changelog ``out``."""
    stream = hourly_exposure_counts(_sessions(spark, source, name_glob, max_files))
    return publish_updates(stream, out, checkpoint, available_now)


def start_channel_exposure_rates(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish running exposure reach and rate per day and channel key to the changelog ``out``."""
    stream = channel_exposure_rates(_sessions(spark, source, name_glob, max_files))
    return publish_updates(stream, out, checkpoint, available_now)


def start_session_state(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish running per-session funnel state to the changelog ``out``."""
    stream = session_progress(_sessions(spark, source, name_glob, max_files))
    return publish_updates(stream, out, checkpoint, available_now)


def start_click_matching(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish each session's clicks with the exposures that led to them to the changelog ``out``."""
    stream = session_clicks(_sessions(spark, source, name_glob, max_files))
    return publish_updates(stream, out, checkpoint, available_now)


def start_frequency_cap(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True, cap: int = FREQUENCY_CAP,
) -> StreamingQuery:
    """Publish how often devices have seen each ad to the changelog ``out``."""
    stream = hourly_ad_views(_sessions(spark, source, name_glob, max_files), cap)
    return publish_updates(stream, out, checkpoint, available_now)


def start_user_scores(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Publish running daily user scores to the changelog ``out``."""
    stream = score_updates(read_landing(spark, source, ACTION_LOG_SCHEMA, name_glob, max_files))
    return publish_updates(stream, out, checkpoint, available_now)


def start_action_log_load(
    spark: SparkSession, source: str, out: str, quarantine: str, checkpoint: str,
    name_glob: str = "*.parquet", max_files: int | None = None, available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append typed action rows to ``out`` and malformed lines to ``quarantine``, both by day.

    Two queries over the same landing folder, each with its own checkpoint
    under ``checkpoint``, so each sink is exactly-once on its own.
    """
    lines = read_landing(spark, source, ACTION_LINES_SCHEMA, name_glob, max_files)
    typed = append_files(landing.typed_actions(lines), out, f"{checkpoint}/typed", [DAY], available_now)
    bad = append_files(landing.quarantined_lines(lines), quarantine, f"{checkpoint}/quarantine", [DAY], available_now)
    return typed, bad


# Reading the current results -------------------------------------------------------

def _files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def current_exposure_detail(spark: SparkSession, out: str) -> DataFrame:
    return _files(spark, out, EXPOSURE_ROWS_SCHEMA).select(*detail.EXPOSURE_DETAIL_COLUMNS)


def current_dedup_sessions(spark: SparkSession, out: str) -> DataFrame:
    return _files(spark, out, SESSION_LOG_SCHEMA)


def current_typed_actions(spark: SparkSession, out: str) -> DataFrame:
    return _files(spark, out, TYPED_ACTIONS_SCHEMA)


def current_quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return _files(spark, quarantine, QUARANTINED_LINES_SCHEMA)


def current_customer_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = latest_values(spark, out, CUSTOMER_COUNTS_SCHEMA, [DAY, *CHANNEL_KEY])
    return counts.select(*CHANNEL_KEY, "user_count", "total_count", DAY)


def current_channel_exposure_rates(spark: SparkSession, out: str) -> DataFrame:
    return latest_values(spark, out, CHANNEL_RATES_SCHEMA, [DAY, *CHANNEL_KEY])


def current_hourly_exposures(spark: SparkSession, out: str) -> DataFrame:
    return latest_values(spark, out, HOURLY_EXPOSURES_SCHEMA, ["hour_start", *CHANNEL_KEY])


def current_session_state(spark: SparkSession, out: str) -> DataFrame:
    state = latest_values(spark, out, SESSION_PROGRESS_SCHEMA, ["release_session"])
    stages = F.array_compact(
        F.array(*[F.when(F.col(_stage_flag(c)) == 1, F.lit(c)) for c in STAGE_CODES])
    )
    return state.select("release_session", stages.alias("stages"), "row_count", "last_ct")


def current_click_matches(spark: SparkSession, out: str) -> DataFrame:
    return latest_values(spark, out, SESSION_CLICKS_SCHEMA, ["release_session"]).select("release_session", F.inline("matches"))


def current_capped_devices(spark: SparkSession, out: str, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Devices and ads at or over the cap, which must be the one that the stream was started with."""
    hours = latest_values(spark, out, AD_VIEWS_SCHEMA, ["device_num", "aid", "hour"])
    times = F.sort_array(F.flatten(F.collect_list("first_times")))
    views = hours.groupBy("device_num", "aid").agg(F.sum("exposures").alias("exposures"), F.get(times, F.lit(cap - 1)).alias("capped_ct"))
    return views.where(F.col("exposures") >= cap)


def current_user_scores(spark: SparkSession, out: str) -> DataFrame:
    scores = latest_values(spark, out, SCORES_SCHEMA, [DAY, "users"])
    return scores.select(F.col("users").alias("user"), "score", DAY)
