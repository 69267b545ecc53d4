"""Alerts: days on which a channel's delivery departs from its usual course.

What is usual for a channel is learned from the channel itself: the median of
the same weekday, and how far days usually lie from it. Medians are not moved
by the breaks that the alerts are for. Days on which a known channel has no
rows count as zero, because lost tracking shows in missing rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY, STAGE_CLICK, STAGE_EXPOSURE, STAGE_REGISTRATION, STAGE_TARGET

#: Measures that count something, and ratios as (part, whole).
COUNTS = ["rows", "reach", "target_rows", "exposures", "clicks"]
RATIOS = {"exposure_ratio": ("exposures", "target_rows"), "click_ratio": ("clicks", "exposures"), "registration_ratio": ("registrations", "clicks")}
#: Median distance times this is the standard deviation of normally spread values.
MAD_TO_DEVIATION = 1.4826
#: Share of the usual value that counts as ordinary variation at least.
LEAST_VARIATION = 0.05


def channel_days(sessions: DataFrame) -> DataFrame:
    """Counts per channel key and calendar day from the log's first day to its last, zero where a channel has no rows."""
    stage = lambda code: F.count(F.when(F.col("release_status") == code, 1))
    shown = F.when(F.col("release_status") == STAGE_EXPOSURE, F.col("device_num"))
    found = sessions.groupBy(DAY, *CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(shown).alias("reach"), stage(STAGE_TARGET).alias("target_rows"),
        stage(STAGE_EXPOSURE).alias("exposures"), stage(STAGE_CLICK).alias("clicks"), stage(STAGE_REGISTRATION).alias("registrations"),
    )
    numbers = [c for c in found.columns if c not in (DAY, *CHANNEL_KEY)]
    first, last = sessions.agg(F.min(DAY), F.max(DAY)).first()
    calendar = F.transform(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))), lambda d: F.date_format(d, "yyyy-MM-dd"))
    blank = sessions.select(*CHANNEL_KEY).distinct().select(F.explode(calendar).alias(DAY), *CHANNEL_KEY)
    filled = found.unionByName(blank.select("*", *[F.lit(0).cast("long").alias(c) for c in numbers]))
    return filled.groupBy(DAY, *CHANNEL_KEY).agg(*[F.sum(c).alias(c) for c in numbers])


def channel_anomaly_alerts(sessions: DataFrame, threshold: float = 5.0, least_days: int = 3) -> DataFrame:
    """One row per day, channel key and measure that departs from the channel's usual course.

    ``usual`` is the median of the channel's values on the same weekday, of
    which there must be ``least_days``. ``deviation`` is the distance from it in
    units of ordinary variation: the typical distance of the channel's days
    from their own usual values, but no less than chance alone gives for
    counts of that size. Measures beyond ``threshold`` units are reported as a
    ``drop`` or a ``surge``.
    """
    days = channel_days(sessions)
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"), F.lit(None).cast("double").alias("whole")) for c in COUNTS]
    measures += [
        F.struct(F.lit(name).alias("measure"), (F.col(part) / F.nullif(F.col(whole), F.lit(0))).alias("value"), F.col(whole).cast("double").alias("whole"))
        for name, (part, whole) in RATIOS.items()
    ]
    long = days.select(DAY, *CHANNEL_KEY, F.dayofweek(F.to_date(DAY)).alias("weekday"), F.inline(F.array(*measures))).where("value is not null")
    key = [*CHANNEL_KEY, "measure"]
    usual = long.groupBy(*key, "weekday").agg(F.median("value").alias("usual"), F.count(F.lit(1)).alias("n"))
    placed = _beside(long, usual, [*key, "weekday"]).withColumn("distance", F.abs(F.col("value") - F.col("usual")))
    spread = placed.groupBy(*key).agg((F.median("distance") * MAD_TO_DEVIATION).alias("spread"))
    placed = _beside(placed, spread, key)
    # A count varies by its root, and a ratio by both of its counts; one more event either way is never unusual.
    n = F.col("whole")
    chance = F.sqrt(F.when(n.isNull(), F.col("usual") + 1).otherwise((F.col("usual") * n + 1) * (F.col("usual") + 1) / (n * n)))
    unit = F.greatest("spread", chance, F.col("usual") * LEAST_VARIATION)
    scored = placed.withColumn("deviation", F.col("distance") / unit)
    return scored.where((F.col("n") >= least_days) & (F.col("deviation") > threshold)).select(
        DAY, *CHANNEL_KEY, "measure", "value", "usual", "deviation", F.when(F.col("value") < F.col("usual"), "drop").otherwise("surge").alias("change")
    )


def _beside(rows: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    """Join on ``key`` with null equal to null; only the other columns of ``other`` are added."""
    named = other.select(*[F.col(c).alias(f"_{c}") if c in key else F.col(c) for c in other.columns])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(named[f"_{c}"]) for c in key])
    return rows.join(named, same).drop(*[f"_{c}" for c in key])
