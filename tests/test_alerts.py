"""Channel alerts on made-up logs with planted breaks."""

from __future__ import annotations

import random

import pytest

from admart.model import SESSION_LOG_SCHEMA
from admart.plans import alerts

START, DAY_MS = 1772323200000, 86_400_000


def log(days=28, breaks=None, seed=1):
    """Rows of three channels with a weekly rhythm; ``breaks`` maps (channel, day, stage) to a factor."""
    rng, rows = random.Random(seed), []
    for d in range(days):
        weekend = 0.5 if d % 7 in (0, 6) else 1.0
        for channel, size in (("steady", 300), ("small", 40), (None, 120)):
            for status, share in (("01", 1.0), ("03", 0.8), ("04", 0.2)):
                factor = (breaks or {}).get((channel, d, status), (breaks or {}).get((channel, d, None), 1.0))
                n = int(rng.gauss(1, 0.05) * size * share * weekend * factor)
                rows += [(f"s{d}-{i}", status, f"d{rng.random()}", "1", "feed", channel, "{}", START + d * DAY_MS, f"2026-03-{d + 1:02d}") for i in range(n)]
    return rows


def found(spark, rows):
    return {(r.channels, int(r.bdp_day[-2:]) - 1, r.measure): r.change for r in alerts.channel_anomaly_alerts(spark.createDataFrame(rows, SESSION_LOG_SCHEMA)).collect()}


def test_steady_channels_raise_no_alert(spark):
    assert found(spark, log()) == {}


def test_planted_breaks_are_found(spark):
    got = found(spark, log(breaks={("steady", 10, None): 0.0, (None, 17, "04"): 6.0, ("small", 18, "03"): 0.05, (None, 25, "03"): 0.05}))
    assert got[("steady", 10, "rows")] == "drop" and got[("steady", 10, "reach")] == "drop"
    assert got[(None, 17, "clicks")] == "surge" and got[(None, 17, "click_ratio")] == "surge"
    assert got[("small", 18, "exposures")] == "drop" and got[(None, 25, "exposure_ratio")] == "drop"
    assert {(c, d) for c, d, _ in got} == {("steady", 10), (None, 17), ("small", 18), (None, 25)}


def test_empty_log(spark):
    assert found(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_tables(spark, request, folder):
    from admart import jobs

    assert jobs.channel_anomaly_alerts(spark, request.getfixturevalue(folder)).count() < 500
