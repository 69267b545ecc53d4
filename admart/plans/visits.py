"""Visits: each user's actions split at pauses.

Two actions in one stretch of time as long as the pause that ends a visit
belong to the same visit, so actions are first summed up per user and
stretch, which Spark does before rows are shuffled. What is left to put in
order is one row per user and stretch, however busy the user was in it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import action_weight

GAP = timedelta(minutes=30)


def event_millis(ct: str | Column = "ct") -> Column:
    """Epoch milliseconds of a time written as 13 digits or as ``yyyy-MM-dd HH:mm:ss`` in UTC, else null."""
    c = F.col(ct) if isinstance(ct, str) else ct
    clock = [F.substring(c, at, 2).try_cast("int") for at in (12, 15, 18)]
    seconds = clock[0] * 3600 + clock[1] * 60 + clock[2]
    days = F.datediff(F.left(c, F.lit(10)).try_cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    written = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(c.rlike(r"^[0-9]{13}\z"), c.try_cast("long")).when(written, (days * 86400 + seconds) * 1000)


def user_visits(actions: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One row per visit: a longest run of a user's actions with at most ``gap`` between neighbours.

    Days play no part, so a visit may cross midnight. Actions without a user
    or a readable time are left out; repeated rows count each time.
    """
    pause = gap // timedelta(milliseconds=1)
    if pause <= 0:
        raise ValueError(f"gap must be positive, got {gap}")
    timed = actions.select("users", "action", event_millis("ct").alias("at")).where("users is not null and at is not null")
    stretches = timed.groupBy("users", F.floor(F.col("at") / pause).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("actions"), F.sum(action_weight("action")).alias("score")
    )
    in_order = Window.partitionBy("users").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy(F.col("users").alias("user"), "visit").agg(
        F.timestamp_millis(F.min("first")).alias("visit_start"), F.timestamp_millis(F.max("last")).alias("visit_end"),
        F.sum("actions").alias("actions"), F.sum("score").alias("score"),
    ).drop("visit")
