"""Daily reports over the session log: funnels, reach, frequency, creatives and channels.

All reports group by the day (or by session / ad over all days) and count
exactly. Distinct counts are computed after deduplicating to the counted
grain, so each distinct count is one shuffle of pre-aggregated rows rather
than an expansion of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import payload_field
from admart.model import (
    CHANNEL_KEY,
    DAY,
    STAGE_ARRIVAL,
    STAGE_CLICK,
    STAGE_CODES,
    STAGE_EXPOSURE,
    STAGE_REGISTRATION,
    STAGE_TARGET,
)
from admart.operators import filter_stage, top_k_per_group
from admart.plans.marts import exposure_counts_by_channel


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def utc_day_of_ct(ct: str = "ct"):
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ct) / F.lit(86400000)).cast("int"))


def code_labels(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Rows per stage code (null included) with the code's name and description.

    The log is aggregated to one row per code before the lookup, so the join
    works on a handful of rows; unknown codes and null get null labels.
    """
    counts = sessions.groupBy("release_status").agg(F.count(F.lit(1)).alias("row_count"))
    labels = stages.select("release_status", "stage_name", "stage_desc")
    return counts.join(labels, "release_status", "left").select(
        "release_status", "stage_name", "stage_desc", "row_count"
    )


def preview_rows(channel_customers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a channel table in key order, nulls first (a top-k, not a full sort)."""
    order = [F.col(DAY).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in CHANNEL_KEY]
    return channel_customers.orderBy(*order).limit(n)


def session_spans(sessions: DataFrame) -> DataFrame:
    """Per session: time span, rows, stages reached and first and last partition day."""
    known = F.when(F.col("release_status").isin(*STAGE_CODES), F.col("release_status"))
    return (
        sessions.where(F.col("release_session").isNotNull())
        .groupBy("release_session")
        .agg(
            F.min("ct").alias("first_ct"),
            F.max("ct").alias("last_ct"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(known).alias("stages"),
            F.max(known).alias("top_stage"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .select(
            "release_session", "first_ct", "last_ct",
            (F.col("last_ct") - F.col("first_ct")).alias("duration_ms"),
            "row_count", "stages", "top_stage", "first_day", "last_day",
        )
    )


def midnight_crossing_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions over several partition days, with their exposures on days lacking a customer row.

    Aggregated first per session and day (exposure rows, whether a customer
    row exists), then per session.
    """
    per_day = (
        sessions.where(F.col("release_session").isNotNull())
        .groupBy("release_session", DAY)
        .agg(
            F.count(F.when(F.col("release_status") == STAGE_EXPOSURE, 1)).alias("exposures"),
            F.max((F.col("release_status") == STAGE_TARGET).cast("int")).alias("has_customer"),
        )
    )
    orphan = F.when(F.coalesce(F.col("has_customer"), F.lit(0)) == 0, F.col("exposures")).otherwise(0)
    return (
        per_day.groupBy("release_session")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.sum(orphan).cast("long").alias("orphan_exposures"),
        )
        .where(F.col("days") > 1)
    )


def late_row_report(sessions: DataFrame) -> DataFrame:
    """Rows per partition day and lag in days between the UTC day of ct and the partition day."""
    lag = F.datediff(F.to_date(F.col(DAY)), utc_day_of_ct("ct")).alias("lag_days")
    return sessions.groupBy(DAY, lag).agg(F.count(F.lit(1)).alias("row_count")).select(DAY, "lag_days", "row_count")


def session_funnel_by_channel(sessions: DataFrame) -> DataFrame:
    """Distinct sessions and devices per day, channel key and known funnel stage."""
    keys = [DAY, *CHANNEL_KEY, "release_status"]
    return (
        sessions.where(F.col("release_status").isin(*STAGE_CODES))
        .groupBy(*keys)
        .agg(
            F.count_distinct("release_session").alias("sessions"),
            F.count_distinct("device_num").alias("devices"),
        )
        .select(*keys, "sessions", "devices")
    )


def funnel_conversion_by_channel(sessions: DataFrame) -> DataFrame:
    """Target sessions per day and channel key and how many reached each later stage.

    Each session is first reduced to one row per day and key with a flag per
    stage, so the per-key counts are plain sums.
    """
    def has(code):
        return F.max((F.col("release_status") == code).cast("int"))

    flags = (
        sessions.where(F.col("release_session").isNotNull())
        .where(F.col("release_status").isin(STAGE_TARGET, STAGE_EXPOSURE, STAGE_CLICK, STAGE_ARRIVAL, STAGE_REGISTRATION))
        .groupBy(DAY, *CHANNEL_KEY, "release_session")
        .agg(
            has(STAGE_TARGET).alias("t"),
            has(STAGE_EXPOSURE).alias("e"),
            has(STAGE_CLICK).alias("c"),
            has(STAGE_ARRIVAL).alias("a"),
            has(STAGE_REGISTRATION).alias("r"),
        )
        .where(F.col("t") == 1)
    )
    counts = flags.groupBy(DAY, *CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("targets"),
        F.sum("e").cast("long").alias("exposed"),
        F.sum("c").cast("long").alias("clicked"),
        F.sum("a").cast("long").alias("arrived"),
        F.sum("r").cast("long").alias("registered"),
    )
    return counts.select(
        DAY, *CHANNEL_KEY, "targets", "exposed", "clicked", "arrived", "registered",
        _ratio("exposed", "targets").alias("exposure_ratio"),
        _ratio("clicked", "exposed").alias("click_ratio"),
        _ratio("arrived", "clicked").alias("arrival_ratio"),
        _ratio("registered", "arrived").alias("registration_ratio"),
    )


def click_rate_by_segment(sessions: DataFrame, customer_detail: DataFrame) -> DataFrame:
    """Exposed target sessions, clicked ones and their ratio per day and demographic segment."""
    from admart.functions import age_band

    segments = (
        customer_detail.where(F.col("release_session").isNotNull())
        .select(DAY, "release_session", age_band("age").alias("age_range"), "gender", "area_code")
        .distinct()
    )
    activity = (
        sessions.where(F.col("release_session").isNotNull())
        .where(F.col("release_status").isin(STAGE_EXPOSURE, STAGE_CLICK))
        .groupBy(DAY, "release_session")
        .agg(
            F.max((F.col("release_status") == STAGE_EXPOSURE).cast("int")).alias("e"),
            F.max((F.col("release_status") == STAGE_CLICK).cast("int")).alias("c"),
        )
        .where(F.col("e") == 1)
    )
    joined = segments.join(activity, [DAY, "release_session"], "inner")
    return (
        joined.groupBy(DAY, "age_range", "gender", "area_code")
        .agg(F.count(F.lit(1)).alias("exposed"), F.sum("c").cast("long").alias("clicked"))
        .select(DAY, "age_range", "gender", "area_code", "exposed", "clicked",
                (F.col("clicked") / F.col("exposed")).alias("ctr"))
    )


def creative_performance(sessions: DataFrame) -> DataFrame:
    """Exposures, reach, clicks and click-through per day, ad and creative from the payload."""
    rows = filter_stage(sessions, STAGE_EXPOSURE, STAGE_CLICK).select(
        DAY, "release_status", "device_num",
        payload_field("aid").alias("aid"), payload_field("matter_id").alias("matter_id"),
    )
    is_exp = F.col("release_status") == STAGE_EXPOSURE
    return (
        rows.groupBy(DAY, "aid", "matter_id")
        .agg(
            F.count(F.when(is_exp, 1)).alias("exposures"),
            F.count_distinct(F.when(is_exp, F.col("device_num"))).alias("reach"),
            F.count(F.when(F.col("release_status") == STAGE_CLICK, 1)).alias("clicks"),
        )
        .select(DAY, "aid", "matter_id", "exposures", "reach", "clicks", _ratio("clicks", "exposures").alias("ctr"))
    )


def ad_reach_frequency(sessions: DataFrame) -> DataFrame:
    """Per ad over all days: impressions, distinct devices, average frequency, devices reached 3+ times."""
    per_device = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .where(F.col("device_num").isNotNull())
        .select(payload_field("aid").alias("aid"), "device_num")
        .where(F.col("aid").isNotNull())
        .groupBy("aid", "device_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_device.groupBy("aid")
        .agg(
            F.sum("n").cast("long").alias("impressions"),
            F.count(F.lit(1)).alias("reach"),
            F.count(F.when(F.col("n") >= 3, 1)).alias("reach_3plus"),
        )
        .select("aid", "impressions", "reach", (F.col("impressions") / F.col("reach")).alias("avg_frequency"), "reach_3plus")
    )


def channel_daily_kpis(sessions: DataFrame) -> DataFrame:
    """Customer, exposed and clicking devices and registered sessions per day and channel key.

    Rows are first reduced to distinct (day, key, stage, id), where the id is
    the device (or the session for registrations); the four counts are then
    conditional counts in one aggregation.
    """
    stages = [STAGE_TARGET, STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTRATION]
    ids = (
        sessions.where(F.col("release_status").isin(*stages))
        .select(
            DAY, *CHANNEL_KEY, "release_status",
            F.when(F.col("release_status") == STAGE_REGISTRATION, F.col("release_session"))
            .otherwise(F.col("device_num")).alias("id"),
        )
        .distinct()
    )

    def n(code):
        return F.count(F.when(F.col("release_status") == code, F.col("id")))

    return (
        ids.groupBy(DAY, *CHANNEL_KEY)
        .agg(
            n(STAGE_TARGET).alias("customers"),
            n(STAGE_EXPOSURE).alias("exposed"),
            n(STAGE_CLICK).alias("clickers"),
            n(STAGE_REGISTRATION).alias("registrations"),
        )
        .select(DAY, *CHANNEL_KEY, "customers", "exposed", "clickers", "registrations")
    )


def exposure_frequency_histogram(sessions: DataFrame) -> DataFrame:
    """Per day, the number of devices exposed exactly n times."""
    per_device = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .where(F.col("device_num").isNotNull())
        .groupBy(DAY, "device_num")
        .agg(F.count(F.lit(1)).alias("exposures_per_device"))
    )
    return per_device.groupBy(DAY, "exposures_per_device").agg(F.count(F.lit(1)).alias("devices"))


def top_channels_by_reach(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` channel keys with the most distinct exposed devices."""
    reach = exposure_counts_by_channel(sessions)
    order = [F.col("exposure_count").desc()] + [F.col(c).asc_nulls_first() for c in CHANNEL_KEY]
    return top_k_per_group(reach, [DAY], order, k).select(
        DAY, F.col("rank").cast("int").alias("rank"), *CHANNEL_KEY, "exposure_count"
    )


def top_areas_by_customers(customer_detail: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` payload area codes with the most distinct customer devices."""
    per_area = (
        customer_detail.where(F.col("area_code").isNotNull() & F.col("device_num").isNotNull())
        .groupBy(DAY, "area_code")
        .agg(F.count_distinct("device_num").alias("devices"))
    )
    order = [F.col("devices").desc(), F.col("area_code").asc()]
    return top_k_per_group(per_area, [DAY], order, k).select(
        DAY, F.col("rank").cast("int").alias("rank"), "area_code", "devices"
    )


def hot_device_report(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, devices producing at least ``min_share`` of all that day's rows.

    Per-device counts are joined to per-day totals; the totals have one row
    per day, which adaptive execution broadcasts after measuring them
    (a sort-merge join is the fallback beyond the broadcast threshold).
    """
    per_device = (
        sessions.where(F.col("device_num").isNotNull())
        .groupBy(DAY, "device_num")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    per_day = sessions.groupBy(DAY).agg(F.count(F.lit(1)).alias("day_rows"))
    joined = per_device.join(per_day, DAY)
    return joined.where(F.col("row_count") >= F.col("day_rows") * F.lit(min_share)).select(
        DAY, "device_num", "row_count", (F.col("row_count") / F.col("day_rows")).alias("share")
    )


_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def geo_grid_customers(customer_detail: DataFrame) -> DataFrame:
    """Distinct customer devices per day on a grid of tenth-degree longitude/latitude cells."""
    def cell(c):
        return F.floor(F.col(c).try_cast("decimal(30,20)") * F.lit(10).cast("decimal(2,0)")).try_cast("int")

    rows = customer_detail.where(
        F.col("device_num").isNotNull()
        & F.col("longitude").rlike(_DECIMAL_TEXT)
        & F.col("latitude").rlike(_DECIMAL_TEXT)
    ).select(DAY, cell("longitude").alias("cell_lon"), cell("latitude").alias("cell_lat"), "device_num")
    return (
        rows.where(F.col("cell_lon").isNotNull() & F.col("cell_lat").isNotNull())
        .groupBy(DAY, "cell_lon", "cell_lat")
        .agg(F.count_distinct("device_num").alias("devices"))
    )


def model_mix_by_channel(customer_detail: DataFrame) -> DataFrame:
    """Distinct customer devices per day, source, handset model and model version."""
    return (
        customer_detail.where(F.col("device_num").isNotNull())
        .groupBy(DAY, "sources", "model_code", "model_version")
        .agg(F.count_distinct("device_num").alias("devices"))
    )


def source_share_change(customer_detail: DataFrame) -> DataFrame:
    """Per day and source: share of the day's customer devices and its change from the previous day.

    The previous day is the latest earlier day present; the day list has one
    row per calendar day, so ordering it in a single window is bounded.
    """
    rows = customer_detail.where(F.col("device_num").isNotNull())
    per_source = rows.groupBy(DAY, "sources").agg(F.count_distinct("device_num").alias("devices"))
    per_day = rows.groupBy(DAY).agg(F.count_distinct("device_num").alias("day_devices"))
    days = per_day.select(DAY, F.lag(DAY).over(Window.orderBy(DAY)).alias("prev_day"))
    shares = per_source.join(per_day, DAY).select(
        DAY, "sources", "devices", (F.col("devices") / F.col("day_devices")).alias("share")
    )
    cur = shares.join(days, DAY)
    prev = shares.select(
        F.col(DAY).alias("prev_day"), F.col("sources").alias("prev_sources"), F.col("share").alias("prev_share")
    )
    joined = cur.join(
        prev,
        (cur["prev_day"] == prev["prev_day"]) & cur["sources"].eqNullSafe(prev["prev_sources"]),
        "left",
    )
    return joined.select(
        cur[DAY], cur["sources"], "devices", "share", "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def rolling_reach_7d(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Distinct exposed devices per day and channel key over the ``days`` days ending that day.

    Each active day of a device is copied forward to the days whose window
    holds it, up to the device's next active day, so every device appears once
    per target day and a plain count is exact; only days present in the table
    are reported.
    """
    exposed = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .where(F.col("device_num").isNotNull())
        .select(DAY, *CHANNEL_KEY, "device_num")
        .distinct()
    )
    active = F.to_date(F.col(DAY))
    next_active = F.lead(active).over(Window.partitionBy(*CHANNEL_KEY, "device_num").orderBy(DAY))
    last = F.least(F.date_add(active, days - 1), F.date_sub(next_active, 1))
    spans = exposed.select(active.alias("first"), last.alias("last"), *CHANNEL_KEY)
    forward = spans.select(F.explode(F.sequence("first", "last")).alias("target_date"), *CHANNEL_KEY)
    forward = forward.withColumn("target_day", F.date_format("target_date", "yyyy-MM-dd")).drop("target_date")
    table_days = sessions.select(F.col(DAY).alias("target_day")).distinct()
    return (
        forward.join(table_days, "target_day")
        .groupBy("target_day", *CHANNEL_KEY)
        .agg(F.count(F.lit(1)).alias("reach_7d"))
        .select(F.col("target_day").alias(DAY), *CHANNEL_KEY, "reach_7d")
    )


def first_customer_days(sessions: DataFrame) -> DataFrame:
    """Each customer device's first day with a target row."""
    return (
        filter_stage(sessions, STAGE_TARGET)
        .where(F.col("device_num").isNotNull())
        .groupBy("device_num")
        .agg(F.min(DAY).alias("first_day"))
    )


def customer_device_days(sessions: DataFrame) -> DataFrame:
    return (
        filter_stage(sessions, STAGE_TARGET)
        .where(F.col("device_num").isNotNull())
        .select(DAY, "device_num")
        .distinct()
    )


def new_customer_devices(sessions: DataFrame) -> DataFrame:
    """Per day, customer devices seen for the first time and those seen on an earlier day."""
    joined = customer_device_days(sessions).join(first_customer_days(sessions), "device_num")
    return (
        joined.groupBy(DAY)
        .agg(
            F.count(F.when(F.col("first_day") == F.col(DAY), 1)).alias("new_devices"),
            F.count(F.when(F.col("first_day") < F.col(DAY), 1)).alias("returning_devices"),
        )
    )


def customer_retention(sessions: DataFrame, horizon: int = 7) -> DataFrame:
    """Per first-day cohort, devices back as customers on each of the next ``horizon`` days."""
    firsts = first_customer_days(sessions)
    active = customer_device_days(sessions).join(firsts, "device_num").select(
        F.col("first_day").alias("cohort_day"),
        F.datediff(F.to_date(F.col(DAY)), F.to_date(F.col("first_day"))).alias("day_offset"),
        "device_num",
    )
    counts = (
        active.where(F.col("day_offset").between(0, horizon))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    grid = firsts.select(F.col("first_day").alias("cohort_day")).distinct().select(
        "cohort_day", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset")
    )
    return grid.join(counts, ["cohort_day", "day_offset"], "left").select(
        "cohort_day", F.col("day_offset").cast("int").alias("day_offset"),
        F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices"),
    )
