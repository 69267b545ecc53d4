"""Mart layer: customer and exposure counts by channel and segment, and exposure rates.

Counts of "users" are exact counts of distinct devices. Every grouping keeps
the day as a key, so many days can run in one plan without mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import age_band, age_by_year, gender_code, rounded_rate
from admart.model import CHANNEL_KEY, DAY, SEGMENT_KEY, STAGE_EXPOSURE, STAGE_TARGET
from admart.operators import exact_distinct_cube, filter_stage

CUSTOMERS_BY_CHANNEL_COLUMNS = CHANNEL_KEY + ["user_count", "total_count", DAY]
CUSTOMER_CUBE_COLUMNS = SEGMENT_KEY + ["user_count", "total_count", "grouping_id", DAY]
EXPOSURE_RATE_BY_CHANNEL_COLUMNS = CHANNEL_KEY + ["exposure_count", "exposure_rates", DAY]
EXPOSURE_RATE_BY_SEGMENT_COLUMNS = SEGMENT_KEY + ["exposure_count", "exposure_rates", DAY]
EXPOSURE_CUBE_COLUMNS = SEGMENT_KEY + ["grouping_id", "exposure_count", "exposure_rates", DAY]


def customers_by_channel(customers: DataFrame) -> DataFrame:
    """Per day and channel key: distinct customer devices and customer rows with a device.

    ``customers`` are stage-01 rows (the customer detail or the raw log; other
    stages are dropped). Null keys form their own groups.
    """
    rows = filter_stage(customers, STAGE_TARGET)
    return (
        rows.groupBy(DAY, *CHANNEL_KEY)
        .agg(
            F.count_distinct("device_num").alias("user_count"),
            F.count("device_num").alias("total_count"),
        )
        .select(*CUSTOMERS_BY_CHANNEL_COLUMNS)
    )


def segment_rows(customer_detail: DataFrame) -> DataFrame:
    """Customer rows with the segment columns: age band from the age, gender code and area."""
    return customer_detail.select(
        DAY, *CHANNEL_KEY, age_band("age").alias("age_range"), "gender", "area_code", "device_num"
    )


def customer_cube(customer_detail: DataFrame) -> DataFrame:
    """Per day, distinct devices and device rows for all 64 subsets of the segment key.

    Rows are first reduced to one per day, segment and device with the row
    count ``n`` (null-device rows kept with n = 0 so that all-null cells still
    appear). Devices are then counted per segment, each at its first row in a
    cell, and these counts are summed up the cube; only devices seen in very
    many segments that day are expanded into the cube and counted distinctly
    (see ``exact_distinct_cube``), which keeps the 64-way expansion bounded by
    the segment dimensions instead of by the number of devices.
    """
    seg = segment_rows(customer_detail)
    per_device = seg.groupBy(DAY, *SEGMENT_KEY, "device_num").agg(F.count("device_num").alias("n"))
    cube = exact_distinct_cube(
        per_device, SEGMENT_KEY, "device_num", weight="n", distinct_name="user_count", weight_name="total_count"
    )
    return cube.select(*CUSTOMER_CUBE_COLUMNS)


def exposure_counts_by_channel(exposures: DataFrame) -> DataFrame:
    """Per day and channel key: distinct exposed devices (reach)."""
    return (
        filter_stage(exposures, STAGE_EXPOSURE)
        .groupBy(DAY, *CHANNEL_KEY)
        .agg(F.count_distinct("device_num").alias("exposure_count"))
    )


def exposure_rate_by_channel(exposures: DataFrame, channel_customers: DataFrame) -> DataFrame:
    """Exposed devices per day and channel key, over the customer devices of the same key.

    The rate is left unclamped (exposed devices need not be customers) and is
    null when no customer row matches (a null key never matches) or it has 0
    devices. Both sides are aggregated before the join, so the join works on
    one row per day and key.
    """
    reach = exposure_counts_by_channel(exposures)
    cust = channel_customers.select(DAY, *CHANNEL_KEY, "user_count")
    joined = reach.join(cust, [DAY, *CHANNEL_KEY], "left")
    return joined.select(
        *CHANNEL_KEY,
        "exposure_count",
        rounded_rate("exposure_count", "user_count").alias("exposure_rates"),
        DAY,
    )


def exposure_rate_by_channel_from_log(sessions: DataFrame) -> DataFrame:
    """``exposure_rate_by_channel`` computed in one pass over the session log.

    Equal to joining the exposure reach with ``customers_by_channel``, but the
    log is scanned once: target and exposure rows are reduced to distinct
    (day, channel key, stage, device) rows, and one aggregation per day and
    key counts exposed and customer devices with conditional counts. As in
    the join, a key with a null value never finds its customers, so its rate
    is null.
    """
    status = F.col("release_status")
    per_device = (
        filter_stage(sessions, STAGE_TARGET, STAGE_EXPOSURE)
        .select(DAY, *CHANNEL_KEY, "release_status", "device_num")
        .distinct()
    )
    counts = per_device.groupBy(DAY, *CHANNEL_KEY).agg(
        F.count(F.when(status == STAGE_EXPOSURE, F.col("device_num"))).alias("exposure_count"),
        F.max((status == STAGE_EXPOSURE).cast("int")).alias("has_exposure"),
        F.count(F.when(status == STAGE_TARGET, F.col("device_num"))).alias("user_count"),
        F.max((status == STAGE_TARGET).cast("int")).alias("has_customers"),
    )
    matched = F.col("has_customers") == 1
    for c in [DAY, *CHANNEL_KEY]:
        matched = matched & F.col(c).isNotNull()
    return counts.where(F.col("has_exposure") == 1).select(
        *CHANNEL_KEY,
        "exposure_count",
        F.when(matched, rounded_rate("exposure_count", "user_count")).alias("exposure_rates"),
        DAY,
    )


def exposure_segment_pairs(sessions: DataFrame, customer_detail: DataFrame) -> DataFrame:
    """Distinct (day, exposure channel key, customer segment, exposed device) of joined pairs.

    Exposures pair with the same day's customer rows of the same non-null
    session. Only distinct devices are counted downstream, so both sides are
    deduplicated before the join: repeats would only multiply pairs.
    """
    exposures = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .where(F.col("release_session").isNotNull())
        .select(DAY, "release_session", *CHANNEL_KEY, "device_num")
        .distinct()
    )
    segments = (
        customer_detail.where(F.col("release_session").isNotNull())
        .select(DAY, "release_session", age_band("age").alias("age_range"), "gender", "area_code")
        .distinct()
    )
    return exposures.join(segments, [DAY, "release_session"], "inner").select(DAY, *SEGMENT_KEY, "device_num")


def segment_customers(customer_detail: DataFrame) -> DataFrame:
    """The full-detail cells of the customer cube (grouping id 0), by a plain grouping."""
    counts = segment_rows(customer_detail).groupBy(DAY, *SEGMENT_KEY).agg(F.count_distinct("device_num").alias("user_count"))
    return counts.withColumn("grouping_id", F.lit(0).cast("long"))


def exposure_rate_by_segment(
    sessions: DataFrame, customer_detail: DataFrame, cube: DataFrame
) -> DataFrame:
    """Distinct exposed devices per day and full segment, over the segment's customer devices.

    Only full segments (no subtotals). The rate uses the customer cube's
    full-detail rows (grouping_id 0) matched by plain equality, so a segment
    with any null key gets a null rate.
    """
    return _segment_rates(exposure_segment_pairs(sessions, customer_detail), cube)


def exposure_rate_by_segment_from_enriched(enriched: DataFrame, cube: DataFrame) -> DataFrame:
    """``exposure_rate_by_segment`` from the stored enriched exposures, which already are the joined pairs.

    Their age and gender follow other rules than the segments, so both are
    derived from the id card as in the customer detail.
    """
    pairs = enriched.select(
        DAY, *CHANNEL_KEY, age_band(age_by_year("idcard")).alias("age_range"), gender_code("idcard").alias("gender"), "area_code", "device_num"
    )
    return _segment_rates(pairs, cube)


def _segment_rates(pairs: DataFrame, cube: DataFrame) -> DataFrame:
    """Distinct devices of ``pairs`` per day and full segment, over the segment's devices in the cube."""
    reach = pairs.groupBy(DAY, *SEGMENT_KEY).agg(F.count_distinct("device_num").alias("exposure_count"))
    leaf = cube.where(F.col("grouping_id") == 0).select(DAY, *SEGMENT_KEY, "user_count")
    joined = reach.join(leaf, [DAY, *SEGMENT_KEY], "left")
    return joined.select(
        *SEGMENT_KEY,
        "exposure_count",
        rounded_rate("exposure_count", "user_count").alias("exposure_rates"),
        DAY,
    )


def exposure_cube_subtotals(
    sessions: DataFrame, customer_detail: DataFrame, cube: DataFrame
) -> DataFrame:
    """Exposure reach and rate for all 64 subsets of the segment key.

    Each cell is matched to the customer cube cell of the same day, grouping
    id and values, with null equal to null, so subtotal rows find their
    customer subtotal.
    """
    pairs = exposure_segment_pairs(sessions, customer_detail).distinct()
    reach = exact_distinct_cube(pairs, SEGMENT_KEY, "device_num", distinct_name="exposure_count")
    cust = cube.select(DAY, "grouping_id", *SEGMENT_KEY, "user_count")
    r, c = reach.alias("r"), cust.alias("c")
    keys = [DAY, "grouping_id", *SEGMENT_KEY]
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    joined = r.join(c, cond, "left")
    return joined.select(
        *[F.col(f"r.{k}").alias(k) for k in SEGMENT_KEY],
        F.col("r.grouping_id").alias("grouping_id"),
        F.col("r.exposure_count").alias("exposure_count"),
        rounded_rate(F.col("r.exposure_count"), F.col("c.user_count")).alias("exposure_rates"),
        F.col(f"r.{DAY}").alias(DAY),
    )


def customer_cube_by_week(customer_detail: DataFrame) -> DataFrame:
    """Per ISO week (Monday start), distinct devices and device rows for all 64 subsets of the segment key.

    A device is counted once per week and cell, however many days it shows
    up; segments come from each row as in the daily cube. Rows are reduced to
    one per week, segment and device first, and counted as in the daily cube.
    """
    week = F.date_format(F.date_trunc("week", F.try_to_date(F.col(DAY), "yyyy-MM-dd")), "yyyy-MM-dd")
    seg = segment_rows(customer_detail).withColumn("week_start", week)
    per_device = seg.groupBy("week_start", *SEGMENT_KEY, "device_num").agg(F.count("device_num").alias("n"))
    cube = exact_distinct_cube(
        per_device, SEGMENT_KEY, "device_num", weight="n",
        distinct_name="user_count", weight_name="total_count", day="week_start",
    )
    return cube.select(*SEGMENT_KEY, "user_count", "total_count", "grouping_id", "week_start")
