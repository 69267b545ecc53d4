"""Devices over time: their latest known attributes, and how long they take to register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.model import DAY, STAGE_EXPOSURE, STAGE_REGISTRATION

PROFILE_ATTRIBUTES = ["device_type", "idcard", "area_code", "model_code", "model_version"]
DAY_MS = 24 * 3600 * 1000


def profile_state(customers: DataFrame) -> DataFrame:
    """Per device, each attribute's latest known value with its time, and the first and last day."""
    known = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("ct", F.col(c).alias("value")))).alias(c)
    return customers.where("device_num is not null").groupBy("device_num").agg(
        *[known(c) for c in PROFILE_ATTRIBUTES], F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
    )


def merge_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Two states as one; the order in which days are merged, and merging one again, make no difference."""
    return stored.unionByName(new).groupBy("device_num").agg(
        *[F.max(c).alias(c) for c in PROFILE_ATTRIBUTES], F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def profiles(state: DataFrame) -> DataFrame:
    """One row per device with the values alone."""
    return state.select("device_num", *[F.col(f"{c}.value").alias(c) for c in PROFILE_ATTRIBUTES], "first_day", "last_day")


def registration_delay_curve(sessions: DataFrame) -> DataFrame:
    """Share of devices registered by each number of days after their first exposure.

    Devices that haven't registered count for as long as the log has watched
    them, so recently reached ones don't lower the share: every day's
    registrations are set against the devices still watched then
    (the Kaplan-Meier estimate).
    """
    rows = sessions.where("device_num is not null and ct is not null")
    end = rows.agg(F.max("ct")).first()[0]
    status = F.col("release_status")
    entered = rows.where(status == STAGE_EXPOSURE).groupBy("device_num").agg(F.min("ct").alias("entry"))
    times = rows.where(status == STAGE_REGISTRATION).select("device_num", "ct").distinct()
    registered = times.join(entered, "device_num").where("ct >= entry").groupBy("device_num").agg(F.min("ct").alias("registered"))
    watched = entered.join(registered, "device_num", "left")
    delay = F.floor((F.coalesce("registered", F.lit(end)) - F.col("entry")) / DAY_MS).alias("delay_days")
    by_delay = watched.groupBy(delay).agg(F.count(F.lit(1)).alias("devices"), F.count("registered").alias("registered"))
    # One row per day of delay from here on.
    in_order = Window.orderBy("delay_days")
    at_risk = F.sum("devices").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("registered") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = by_delay.withColumn("at_risk", at_risk).withColumn("registered_share", 1 - left)
    return curve.where("registered > 0").select("delay_days", "at_risk", "registered", "registered_share")
