"""People behind devices: the accounts signed in on them, and the loyalty tiers those accounts hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import tier_of
from admart.model import DAY, STAGE_EXPOSURE
from admart.operators import filter_stage
from admart.operators.running import last_before
from admart.plans.attribution import NO_TOUCH, first_touches

HOUR_MS = 3600 * 1000
NO_USER = "no user"
INACTIVE = "inactive"


def with_account(events: DataFrame, sign_ins: DataFrame, upcoming: bool = False) -> DataFrame:
    """Add ``users``: the account signed in on ``device_num`` at time ``ct``, or with ``upcoming`` the next one to sign in.

    A sign-in at the very time of the event counts. Events and sign-ins of a
    device are put in order hour by hour, so a device with very many of both
    is spread over tasks, and no event is paired with more than one sign-in.
    """
    # Running backwards in time, the last sign-in before an event is the next one after it.
    time = F.bitwise_not("ct") if upcoming else F.col("ct")
    signed = sign_ins.select("device_num", F.col("bound_ct").alias("ct"), F.col("users").alias("_account")).dropDuplicates(["device_num", "ct"])
    both = events.withColumn("_is_event", F.lit(1)).unionByName(signed.withColumn("_is_event", F.lit(0)), allowMissingColumns=True)
    both = both.withColumn("_time", time).withColumn("_hour", F.floor(F.col("_time") / HOUR_MS))
    found = last_before(both, ["device_num"], "_hour", ["_time", "_is_event"], F.col("_account"), "users")
    return found.where("_is_event = 1").select(*events.columns, "users")


def _score_beside(moments: DataFrame, scores: DataFrame, later: bool) -> DataFrame:
    """(users, day, score) for distinct moments: the score of the latest day before, or with ``later`` the best from that day on.

    A user has one row per day at most, so a user's history is bounded by the calendar.
    """
    known = scores.select(F.col("user").alias("users"), DAY, "score", F.lit(0 if later else 1).alias("order"))
    rows = known.unionByName(moments.distinct().withColumn("order", F.lit(1 if later else 0)), allowMissingColumns=True)
    day = F.col(DAY).desc() if later else F.col(DAY)
    so_far = Window.partitionBy("users").orderBy(day, "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.max("score").over(so_far) if later else F.last("score", ignorenulls=True).over(so_far)
    return rows.withColumn("found", value).where(F.col("order") == (1 if later else 0)).select("users", DAY, F.col("found").alias("score"))


def exposures_by_user_tier(sessions: DataFrame, sign_ins: DataFrame, scores: DataFrame) -> DataFrame:
    """Exposures and devices per day and source by the loyalty tier that the device's user held at that moment.

    The tier is that of the user's latest active day before the exposure's:
    ``inactive`` without one, ``no user`` where nobody had signed in yet.
    """
    shown = filter_stage(sessions, STAGE_EXPOSURE).where("device_num is not null and ct is not null")
    shown = shown.groupBy(DAY, "sources", "device_num", "ct").agg(F.count(F.lit(1)).alias("n"))
    people = with_account(shown, sign_ins).groupBy(DAY, "sources", "device_num", "users").agg(F.sum("n").alias("n"))
    # Used twice below, each time with other columns, so Spark would find every exposure's account twice.
    people = people.checkpoint()
    tiers = _score_beside(people.where("users is not null").select("users", DAY), scores, later=False)
    level = F.when(F.col("users").isNull(), NO_USER).when(F.col("score").isNull(), INACTIVE).otherwise(tier_of("score"))
    return (
        people.join(tiers, ["users", DAY], "left")
        .groupBy(DAY, "sources", level.alias("ulevel"), "device_num")
        .agg(F.sum("n").alias("n"))
        .groupBy(DAY, "sources", "ulevel")
        .agg(F.sum("n").alias("exposures"), F.count(F.lit(1)).alias("devices"))
    )


def registration_tiers_by_source(sessions: DataFrame, sign_ins: DataFrame, scores: DataFrame) -> DataFrame:
    """Registrations per credited source and channel by the highest loyalty tier that the new user reached afterwards.

    A registration's user is the next account to sign in on its device; the
    tier is ``none`` without one, or if the user was never active from the
    registration's day on.
    """
    credited = first_touches(sessions).withColumnRenamed("reg_ct", "ct")
    people = with_account(credited, sign_ins, upcoming=True)
    tiers = _score_beside(people.where("users is not null").select("users", DAY), scores, later=True)
    credit = lambda name: F.when(F.col("touch").isNotNull(), F.col(f"touch.{name}")).otherwise(NO_TOUCH).alias(name)
    level = F.when(F.col("score").isNull(), NO_TOUCH).otherwise(tier_of("score")).alias("ulevel")
    reached = people.join(tiers, ["users", DAY], "left").select(credit("sources"), credit("channels"), level, "n")
    return reached.groupBy("sources", "channels", "ulevel").agg(F.sum("n").alias("registrations"))
