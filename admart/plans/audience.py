"""Audiences: who was reached how often, by which sources together, and whom to address again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import payload_field, row_digest
from admart.model import DAY, SESSION_COLUMNS, STAGE_CLICK, STAGE_EXPOSURE, STAGE_REGISTRATION
from admart.operators import filter_stage
from admart.operators.running import last_before, total_before

HOUR_MS = 3600 * 1000
#: Different sets of placements that the driver may hold to finish a reach plan.
FEW_SETS = 100_000


def click_rate_by_frequency(sessions: DataFrame) -> DataFrame:
    """Share of exposures that are clicked, by how many times the device has seen the ad.

    An exposure is a distinct device, ad, session and time; those of a device
    and ad are numbered in order of time. A click belongs to its session's
    latest exposure up to it, or to each of them at that time. A device or
    session of any size is ordered hour by hour, in as many tasks.
    """
    hour = F.floor(F.col("ct") / HOUR_MS)
    exposures = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .select("device_num", payload_field("aid").alias("aid"), "release_session", "ct")
        .dropna()
        .distinct()
        .withColumn("hour", hour)
    )
    clicks = filter_stage(sessions, STAGE_CLICK).select("release_session", "ct").dropna().distinct()
    # At equal times the exposure comes first, so that a click can belong to it.
    times = exposures.select("release_session", "ct", F.lit(0).alias("is_click")).distinct().union(clicks.withColumn("is_click", F.lit(1)))
    shown = F.when(F.col("is_click") == 0, F.col("ct"))
    matched = last_before(times.withColumn("hour", hour), ["release_session"], "hour", ["ct", "is_click"], shown, "shown")
    clicked = matched.where("is_click = 1 and shown is not null").select("release_session", F.col("shown").alias("ct")).distinct()
    numbered = total_before(exposures, ["device_num", "aid"], "hour", ["ct", "release_session"], F.lit(1), "earlier")
    marked = numbered.join(clicked.withColumn("clicked", F.lit(1)), ["release_session", "ct"], "left")
    return (
        marked.groupBy((F.col("earlier") + 1).cast("long").alias("exposure_number"))
        .agg(F.count(F.lit(1)).alias("exposures"), F.count("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("exposures"))
    )


def source_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Devices that two sources both showed an ad to, for every pair of sources that share any.

    Devices are reduced to the set of sources that reached them, and equal
    sets are counted, before pairs are formed: pairs come from the few
    different sets, not from the devices.
    """
    reached = filter_stage(sessions, STAGE_EXPOSURE).select("device_num", "sources").dropna()
    sets = reached.groupBy("device_num").agg(F.sort_array(F.collect_set("sources")).alias("sources"))
    counted = sets.groupBy("sources").agg(F.count(F.lit(1)).alias("n")).select("n", F.col("sources").alias("all"), F.explode("sources").alias("a"))
    reach = counted.groupBy("a").agg(F.sum("n").alias("reach"))
    pairs = counted.select("n", "a", F.explode(F.filter("all", lambda s: s > F.col("a"))).alias("b"))
    shared = pairs.groupBy(F.col("a").alias("source_a"), F.col("b").alias("source_b")).agg(F.sum("n").alias("shared_devices"))
    return (
        shared.join(reach.toDF("source_a", "reach_a"), "source_a")
        .join(reach.toDF("source_b", "reach_b"), "source_b")
        .select(
            "source_a", "source_b", "reach_a", "reach_b", "shared_devices",
            (F.col("shared_devices") / F.col("reach_a")).alias("share_a"), (F.col("shared_devices") / F.col("reach_b")).alias("share_b"),
        )
    )


def reach_plan(sessions: DataFrame, few_sets: int = FEW_SETS) -> DataFrame:
    """The order in which to book placements so that each adds the most devices not yet reached.

    A placement is a source and channel; null is a value of its own. Devices
    are reduced to the set of placements that reached them, and equal sets are
    counted. Each step takes the placement with the most devices left, ties
    by source and channel, and drops the sets that hold it. Spark takes the
    steps until at most ``few_sets`` different sets are left. The result has
    one row per chosen placement, and there are only as many placements as
    sources and channels make.
    """
    placement = F.struct("sources", "channels")
    exposed = filter_stage(sessions, STAGE_EXPOSURE).where("device_num is not null")
    sets = exposed.groupBy("device_num").agg(F.array_sort(F.collect_set(placement)).alias("places"))
    sets = sets.groupBy("places").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def devices(left: DataFrame) -> Counter:
        return Counter({tuple(r.place): r.n for r in left.select(F.explode("places").alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n")).collect()})

    def best(gains: Counter) -> tuple[str | None, str | None]:
        return min(gains, key=lambda p: (-gains[p], [(x is not None, x or "") for x in p]))

    reach = gains = devices(sets)
    chosen = []
    while sets.count() > few_sets:
        place = best(gains)
        chosen.append((place, gains[place]))
        reached = F.filter("places", lambda p: p["sources"].eqNullSafe(place[0]) & p["channels"].eqNullSafe(place[1]))
        sets = sets.where(F.size(reached) == 0).checkpoint()
        gains = devices(sets)
    gains, left = Counter(gains), [({tuple(p) for p in r.places}, r.n) for r in sets.collect()]
    while left:
        place = best(gains)
        chosen.append((place, gains[place]))
        for places, n in left:
            if place in places:
                gains.subtract(dict.fromkeys(places, n))
        left = [x for x in left if place not in x[0]]
    total, rows, everyone = 0, [], sum(n for _, n in chosen)
    for step, (place, new) in enumerate(chosen, 1):
        total += new
        rows.append((step, *place, reach[place], new, total, total / everyone))
    schema = "step int, sources string, channels string, reach long, new_devices long, total_reach long, total_share double"
    return sessions.sparkSession.createDataFrame(rows, schema)


def retargeting_audience(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Devices with a click in the log's last ``days`` days and no registration on any day, with their last click.

    Repeated rows are one click. Of clicks at the same time, the last one is
    that with the smallest source, then channel, then ad, nulls first.
    """
    last = sessions.agg(F.max(DAY)).first()[0]
    first = F.date_format(F.date_sub(F.lit(last).cast("date"), days - 1), "yyyy-MM-dd")
    named = F.col("device_num") != ""
    clicks = filter_stage(sessions, STAGE_CLICK).where(named & (F.col(DAY) >= first)).withColumn("row", row_digest(SESSION_COLUMNS))
    clicks = clicks.select("row", "device_num", "ct", "sources", "channels", payload_field("aid").alias("aid")).dropDuplicates(["row"])
    # The complement turns the latest time into the smallest value, without leaving 64 bits.
    latest_first = F.struct(F.col("ct").isNull(), F.bitwise_not("ct"), "sources", "channels", "aid")
    per_device = clicks.groupBy("device_num").agg(
        F.count(F.lit(1)).alias("clicks"), F.min_by(F.struct("ct", "sources", "channels", "aid"), latest_first).alias("last")
    )
    registered = filter_stage(sessions, STAGE_REGISTRATION).where(named).select("device_num").distinct()
    return per_device.join(registered, "device_num", "left_anti").select(
        "device_num", "clicks", F.col("last.ct").alias("last_click_ct"), "last.sources", "last.channels", "last.aid"
    )
