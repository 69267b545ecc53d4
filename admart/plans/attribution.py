"""Crediting registrations to the exposure that first touched the device.

A registration (a stage '06' row) is credited to the traffic source and
channel of the same device's earliest exposure (stage '03') in the seven
days up to the registration. Ties on time go to the smallest source, then
the smallest channel, nulls first; registrations with no such exposure are
credited to 'none'.

Finding "the earliest exposure at or after ``registration - 7 days``" is an
as-of lookup, not a join of all pairs: one bot device can hold a large
share of all rows, and pairing its registrations with its exposures would
grow quadratically. The lookup is done in two bounded steps, with time cut
into one-minute buckets:

1. Inside the probe's own minute, the registration's probe time is sorted
   together with that device-minute's exposures; a running "last non-null"
   over the reversed order hands each probe the nearest exposure at or
   after it. Partitions are (device, minute), so a hot device is spread
   over as many partitions as it has active minutes, and each window frame
   grows incrementally.
2. If that minute has no later exposure, the answer is the earliest
   exposure of the next minute that has any. Each device-minute is reduced
   to its earliest exposure by a plain aggregation (combined map-side), and
   a per-device window over those summaries, at most one row per active
   minute (bounded by the calendar, about 1,440 a day), hands each probe
   minute the next summary.

Either way the candidate is accepted only if it is not after the
registration itself. Identical registrations (same day, device and time)
are looked up once and counted with their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import payload_field
from admart.model import DAY, STAGE_EXPOSURE, STAGE_REGISTRATION
from admart.operators import filter_stage

LOOKBACK_MS = 7 * 24 * 3600 * 1000
BUCKET_MS = 60 * 1000
NO_TOUCH = "none"


def _bucket(t: Column) -> Column:
    return F.floor(t / F.lit(BUCKET_MS)).cast("long")


def registrations(sessions: DataFrame) -> DataFrame:
    """Registration probes: one row per (day, device, time) with the number of registration rows."""
    return (
        filter_stage(sessions, STAGE_REGISTRATION)
        .where(F.col("device_num").isNotNull() & F.col("ct").isNotNull())
        .groupBy(DAY, "device_num", F.col("ct").alias("reg_ct"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("probe_ct", F.col("reg_ct") - F.lit(LOOKBACK_MS))
    )


def exposures(sessions: DataFrame, creative: bool = False) -> DataFrame:
    """Exposure touches: device, time, source and channel, and with ``creative`` the ad and creative ids."""
    rows = filter_stage(sessions, STAGE_EXPOSURE).where(F.col("device_num").isNotNull() & F.col("ct").isNotNull())
    extra = [payload_field("aid").alias("aid"), payload_field("matter_id").alias("matter_id")] if creative else []
    return rows.select("device_num", "ct", "sources", "channels", *extra)


def _touch_struct(touches: DataFrame) -> Column:
    """A touch as a struct whose natural ordering is (time, source, channel[, ad, creative]), nulls first."""
    return F.struct(*[F.col(c) for c in touches.columns if c != "device_num"])


def _nearest_in_bucket(probes: DataFrame, touches: DataFrame) -> DataFrame:
    """Each probe with the earliest touch at or after its probe time within the probe's own bucket."""
    touch = _touch_struct(touches)
    null_touch = F.lit(None).cast(touches.select(touch.alias("t")).schema["t"].dataType)
    p = probes.select(
        "device_num", _bucket(F.col("probe_ct")).alias("bucket"), F.col("probe_ct").alias("t"),
        F.lit(0).alias("kind"),
        null_touch.alias("touch"), DAY, "reg_ct", "n",
    )
    e = touches.select(
        "device_num", _bucket(F.col("ct")).alias("bucket"), F.col("ct").alias("t"),
        F.lit(1).alias("kind"),
        touch.alias("touch"),
        F.lit(None).cast("string").alias(DAY), F.lit(None).cast("long").alias("reg_ct"), F.lit(None).cast("long").alias("n"),
    )
    # Reversed order of (time, probe before touch, whole touch): the last touch seen
    # before a probe is the nearest touch at or after it.
    w = (
        Window.partitionBy("device_num", "bucket")
        .orderBy(F.col("t").desc(), F.col("kind").desc(), F.col("touch").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = p.unionByName(e).select(
        "device_num", "bucket", "kind", DAY, "reg_ct", "n", "t",
        F.last("touch", ignorenulls=True).over(w).alias("in_bucket"),
    )
    return found.where(F.col("kind") == 0).select("device_num", "bucket", DAY, "reg_ct", "n", "in_bucket")


def _next_bucket_touch(probe_buckets: DataFrame, touches: DataFrame) -> DataFrame:
    """For each (device, probe bucket), the earliest touch of the next later bucket that has touches."""
    firsts = touches.groupBy("device_num", _bucket(F.col("ct")).alias("bucket")).agg(
        F.min(_touch_struct(touches)).alias("touch")
    )
    null_touch = F.lit(None).cast(firsts.schema["touch"].dataType)
    rows = firsts.select("device_num", "bucket", F.lit(0).alias("kind"), "touch").unionByName(
        probe_buckets.select("device_num", "bucket", F.lit(1).alias("kind"), null_touch.alias("touch"))
    )
    # Descending buckets, probe before the summary of its own bucket: the last summary
    # seen before a probe bucket belongs to the nearest strictly later bucket.
    w = (
        Window.partitionBy("device_num")
        .orderBy(F.col("bucket").desc(), F.col("kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.select("device_num", "bucket", "kind", F.last("touch", ignorenulls=True).over(w).alias("next_bucket"))
        .where(F.col("kind") == 1)
        .select("device_num", "bucket", "next_bucket")
    )


def first_touches(sessions: DataFrame, creative: bool = False) -> DataFrame:
    """Each distinct registration (day, device, time, count) with its first touch or null."""
    probes = registrations(sessions)
    touches = exposures(sessions, creative)
    in_bucket = _nearest_in_bucket(probes, touches)
    # Probe buckets come from the registrations themselves, so the in-bucket window runs once.
    probe_buckets = probes.select("device_num", _bucket(F.col("probe_ct")).alias("bucket")).distinct()
    next_bucket = _next_bucket_touch(probe_buckets, touches)
    joined = in_bucket.join(next_bucket, ["device_num", "bucket"], "left")
    candidate = F.coalesce(F.col("in_bucket"), F.col("next_bucket"))
    return joined.select(
        DAY, "device_num", "reg_ct", "n",
        F.when(candidate["ct"] <= F.col("reg_ct"), candidate).alias("touch"),
    )


def registration_attribution(sessions: DataFrame) -> DataFrame:
    """Registrations per registration day and credited source and channel."""
    touched = first_touches(sessions)
    has_touch = F.col("touch").isNotNull()
    return (
        touched.select(
            DAY,
            F.when(has_touch, F.col("touch.sources")).otherwise(F.lit(NO_TOUCH)).alias("sources"),
            F.when(has_touch, F.col("touch.channels")).otherwise(F.lit(NO_TOUCH)).alias("channels"),
            "n",
        )
        .groupBy(DAY, "sources", "channels")
        .agg(F.sum("n").cast("long").alias("registrations"))
    )


def registration_attribution_by_creative(sessions: DataFrame) -> DataFrame:
    """Registrations per registration day and the ad and creative of the credited first touch.

    The same first touch as ``registration_attribution`` (earliest exposure of
    the device in the prior week; ties by source, channel, then ad and
    creative, nulls first), credited to the ``aid`` and ``matter_id`` of that
    exposure's payload; null when the payload does not carry them, 'none' when
    there is no touch.
    """
    touched = first_touches(sessions, creative=True)
    has_touch = F.col("touch").isNotNull()
    return (
        touched.select(
            DAY,
            F.when(has_touch, F.col("touch.aid")).otherwise(F.lit(NO_TOUCH)).alias("aid"),
            F.when(has_touch, F.col("touch.matter_id")).otherwise(F.lit(NO_TOUCH)).alias("matter_id"),
            "n",
        )
        .groupBy(DAY, "aid", "matter_id")
        .agg(F.sum("n").cast("long").alias("registrations"))
    )
