"""Approximate counterparts of the exact marts, for fast dashboards, plus sampling.

Distinct devices are estimated with HyperLogLog sketches (Apache DataSketches,
built into Spark), which merge across partitions and across days; quantiles
use Spark's mergeable quantile summaries. Row counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY, SEGMENT_KEY, SESSION_COLUMNS, STAGE_EXPOSURE, STAGE_TARGET
from admart.operators import cube_with_grouping_id, filter_stage
from admart.plans.marts import segment_rows

# log2 of the number of HLL buckets: 4096 buckets, about 1.6% relative standard error.
# Small cells stay in the sketch's exact list mode.
HLL_LG_K = 12


def _estimate(sketch):
    return F.hll_sketch_estimate(sketch).cast("double")


def _sketched(column: str):
    """The value as sketch input: prefixed, because the sketch skips empty strings; null stays null."""
    return F.concat(F.lit("#"), F.col(column))


def approx_customers_by_channel(sessions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Channel customer counts with the distinct devices estimated; row counts exact."""
    return (
        filter_stage(sessions, STAGE_TARGET)
        .groupBy(DAY, *CHANNEL_KEY)
        .agg(
            F.hll_sketch_agg(_sketched("device_num"), lg_k).alias("sk"),
            F.count("device_num").alias("total_count"),
        )
        .select(*CHANNEL_KEY, _estimate("sk").alias("user_count_est"), "total_count", DAY)
    )


def approx_customer_cube(customer_detail: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The 64-way customer cube with distinct devices estimated.

    One sketch is built per day and full segment; every coarser cell unions
    the sketches of its segments, so the cube expands compact per-segment
    rows instead of raw rows, and no estimate is summed from finer cells.
    """
    leaf = (
        segment_rows(customer_detail)
        .groupBy(DAY, *SEGMENT_KEY)
        .agg(F.hll_sketch_agg(_sketched("device_num"), lg_k).alias("sk"), F.count("device_num").alias("n"))
    )
    cube = cube_with_grouping_id(
        leaf,
        SEGMENT_KEY,
        [F.hll_union_agg("sk").alias("sk"), F.sum("n").cast("long").alias("total_count")],
    )
    return cube.select(*SEGMENT_KEY, _estimate("sk").alias("user_count_est"), "total_count", "grouping_id", DAY)


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: users with a score, and approximate 50th, 90th and 99th percentile scores.

    ``accuracy`` bounds the rank error by 1/accuracy of the users; results are
    scores that occur that day.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        scores.where(F.col("user").isNotNull())
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
        .select(
            DAY, "users",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def approx_heavy_devices(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, devices with at least ``min_share`` of the day's exposure rows.

    Counts are exact: a distributed hash aggregation holds one counter per
    device and partition and spills when needed, so memory per task stays
    bounded while the result meets any error bound. The day totals have one
    row per day; adaptive execution broadcasts them once their measured size
    is under the broadcast threshold and falls back to a sort-merge join
    otherwise.
    """
    rows = filter_stage(sessions, STAGE_EXPOSURE).where(F.col("device_num").isNotNull())
    per_device = rows.groupBy(DAY, "device_num").agg(F.count(F.lit(1)).alias("exposures_est"))
    per_day = rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_device.join(per_day, DAY)
        .where(F.col("exposures_est") >= F.col("n") * F.lit(min_share))
        .select(DAY, "device_num", "exposures_est")
    )


def approx_rolling_reach(sessions: DataFrame, days: int = 7, lg_k: int = HLL_LG_K) -> DataFrame:
    """Seven-day rolling reach per channel key, merging one sketch per day and key.

    Each day's sketch is sent to the ``days`` target days whose window holds
    it and unioned there; only days present in the table are reported.
    """
    daily = (
        filter_stage(sessions, STAGE_EXPOSURE)
        .where(F.col("device_num").isNotNull())
        .groupBy(DAY, *CHANNEL_KEY)
        .agg(F.hll_sketch_agg(_sketched("device_num"), lg_k).alias("sk"))
    )
    forward = daily.select(
        F.explode(F.sequence(F.to_date(F.col(DAY)), F.date_add(F.to_date(F.col(DAY)), days - 1))).alias("target_date"),
        *CHANNEL_KEY,
        "sk",
    )
    forward = forward.withColumn("target_day", F.date_format("target_date", "yyyy-MM-dd")).drop("target_date")
    table_days = sessions.select(F.col(DAY).alias("target_day")).distinct()
    return (
        forward.join(table_days, "target_day")
        .groupBy("target_day", *CHANNEL_KEY)
        .agg(F.hll_union_agg("sk").alias("sk"))
        .select(F.col("target_day").alias(DAY), *CHANNEL_KEY, _estimate("sk").alias("reach_7d_est"))
    )


def sample_sessions(sessions: DataFrame, fraction: float = 0.01, seed: int = 20260301) -> DataFrame:
    """Whole sessions chosen independently with probability ``fraction``, reproducibly from ``seed``.

    The choice is a hash of the seed and the session id, so every row of a
    chosen session is kept wherever it lives, with no shuffle, and the same
    seed gives the same sample. Rows without a session are never chosen.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("release_session")), F.lit(buckets))
    return sessions.where(F.col("release_session").isNotNull() & (h < F.lit(int(fraction * buckets)))).select(
        *SESSION_COLUMNS
    )
