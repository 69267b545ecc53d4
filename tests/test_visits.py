"""Visits against a plain walk through each user's actions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from admart.model import ACTION_LOG_SCHEMA, ACTION_WEIGHTS
from admart.plans import visits
from admart.sources import read_table

START = 1772323200000  # 2026-03-01 00:00 UTC
MINUTE = 60_000


def walk(timed, gap):
    """[(user, first, last, actions, score)] of (user, time, action) rows."""
    found = []
    for user, at, action in sorted(timed):
        if found and found[-1][0] == user and at - found[-1][2] <= gap:
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] + ACTION_WEIGHTS.get(action, 0)]
        else:
            found.append([user, at, at, 1, ACTION_WEIGHTS.get(action, 0)])
    return sorted(map(tuple, found))


@pytest.mark.parametrize("minutes", [1, 30, 100])
def test_visits_split_at_pauses_and_cross_midnight(spark, minutes):
    # Invented actions; pauses of exactly the gap occur often because times are whole minutes.
    rng = random.Random(minutes)
    timed = [(rng.choice("ab"), START + rng.randrange(4000) * MINUTE, rng.choice(["01", "05", "99"])) for _ in range(300)]
    timed += [("c", START + 1435 * MINUTE, "01"), ("c", START + 1441 * MINUTE, "02")] + timed[:20]
    df = spark.createDataFrame([(u, a, None, str(t), "2026-03-01") for u, t, a in timed], ACTION_LOG_SCHEMA)
    got = visits.user_visits(df, dt.timedelta(minutes=minutes))
    millis = [F.unix_millis(c) for c in ("visit_start", "visit_end")]
    assert sorted(map(tuple, got.select("user", *millis, "actions", "score").collect())) == walk(timed, minutes * MINUTE)


def test_readable_times(spark):
    texts = {
        "1772323200000": START, "2026-03-01 00:00:01": START + 1000, "2026-02-30 00:00:00": None, "2026-03-01 24:00:00": None,
        "0": None, "": None, None: None, "2026-03-01": None, "1772323200000\n": None, "2026-03-01 00:00:01\n": None, "１772323200000": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "ct string")
    assert {r.ct: r.at for r in df.select("ct", visits.event_millis("ct").alias("at")).collect()} == texts


def test_no_action_is_lost(spark, odd_dir):
    actions = read_table(spark, odd_dir, "user_action_log")
    usable = actions.where(F.col("users").isNotNull() & visits.event_millis("ct").isNotNull()).count()
    assert visits.user_visits(actions).agg(F.sum("actions")).first()[0] == usable > 0
    with pytest.raises(ValueError):
        visits.user_visits(actions, dt.timedelta(0))
