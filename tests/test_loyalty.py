"""Current-tier upserts: any order of days, and re-applied days, give the same table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from admart.model import DAY
from admart.functions import tier_of
from admart.plans import loyalty
from admart.sources import read_table


def rows_of(df):
    return sorted(map(tuple, df.select("user", "ulevel", "score", "tier_day").collect()), key=repr)


def test_upsert_in_any_order_and_twice(spark, sf_small):
    actions = read_table(spark, sf_small, "user_action_log")
    scores = loyalty.user_scores(loyalty.user_action_counts(actions)).where(F.col("user").isNotNull())
    daily = scores.select("user", tier_of("score").alias("ulevel"), "score", DAY).cache()
    all_at_once = loyalty.user_tier_current(daily)

    days = [r[DAY] for r in daily.select(DAY).distinct().collect()]
    random.Random(4).shuffle(days)
    order = days + days[:3]  # the first three days are applied a second time at the end
    current = loyalty.user_tier_current(daily.where(F.col(DAY) == order[0]))
    for d in order[1:]:
        # The test tables are small: materialise each step so the plan does not grow with the loop.
        merged = loyalty.upsert_current_tiers(current, daily.where(F.col(DAY) == d))
        current = spark.createDataFrame(merged.collect(), merged.schema)
    assert rows_of(current) == rows_of(all_at_once)
    daily.unpersist()
