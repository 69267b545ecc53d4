"""Approximate marts stay within their stated error of the exact ones; sampling keeps whole sessions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY, SEGMENT_KEY
from admart.plans import approx, detail, loyalty, marts, reports
from admart.sources import read_table


def sessions_of(spark, folder):
    return read_table(spark, folder, "release_session_log")


def within(est, exact, rel=0.10):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


def keyed(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_customers_by_channel(spark, request, folder):
    s = sessions_of(spark, request.getfixturevalue(folder))
    keys = [DAY, *CHANNEL_KEY]
    exact = keyed(marts.customers_by_channel(s).collect(), keys)
    est = keyed(approx.approx_customers_by_channel(s).collect(), keys)
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        assert within(est[k]["user_count_est"], e["user_count"]), k
        assert est[k]["total_count"] == e["total_count"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_customer_cube(spark, request, folder):
    cd = detail.customer_detail(sessions_of(spark, request.getfixturevalue(folder)))
    keys = [DAY, "grouping_id", *SEGMENT_KEY]
    exact = keyed(marts.customer_cube(cd).collect(), keys)
    est = keyed(approx.approx_customer_cube(cd).collect(), keys)
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        assert within(est[k]["user_count_est"], e["user_count"]), k
        assert est[k]["total_count"] == e["total_count"]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_rolling_reach(spark, request, folder):
    s = sessions_of(spark, request.getfixturevalue(folder))
    keys = [DAY, *CHANNEL_KEY]
    exact = keyed(reports.rolling_reach_7d(s).collect(), keys)
    est = keyed(approx.approx_rolling_reach(s).collect(), keys)
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        assert within(est[k]["reach_7d_est"], e["reach_7d"]), k


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_score_quantiles_rank_error(spark, request, folder):
    actions = read_table(spark, request.getfixturevalue(folder), "user_action_log")
    scores = loyalty.user_scores(loyalty.user_action_counts(actions)).where(F.col("user").isNotNull())
    by_day = defaultdict(list)
    for r in scores.select(DAY, "score").collect():
        by_day[r[DAY]].append(r["score"])
    out = approx.approx_score_quantiles(scores).collect()
    assert {r[DAY] for r in out} == set(by_day)
    for r in out:
        values = by_day[r[DAY]]
        n = len(values)
        assert r["users"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_heavy_devices(spark, request, folder):
    s = sessions_of(spark, request.getfixturevalue(folder))
    rows = s.where((F.col("release_status") == "03") & F.col("device_num").isNotNull()).select(DAY, "device_num").collect()
    per_day = Counter(r[DAY] for r in rows)
    per_device = Counter((r[DAY], r["device_num"]) for r in rows)
    out = {(r[DAY], r["device_num"]): r["exposures_est"] for r in approx.approx_heavy_devices(s).collect()}
    for (day, dev), n in per_device.items():
        big_n = per_day[day]
        if n >= 0.01 * big_n:
            assert (day, dev) in out
        if n < 0.009 * big_n:
            assert (day, dev) not in out
        if (day, dev) in out:
            assert abs(out[(day, dev)] - n) <= 0.001 * big_n


def test_sample_keeps_whole_sessions_and_is_reproducible(spark, sf_mid):
    s = sessions_of(spark, sf_mid)
    sample = approx.sample_sessions(s, seed=11)
    chosen = {r["release_session"] for r in sample.select("release_session").distinct().collect()}
    assert None not in chosen
    # Every row of a chosen session, repeats kept, and nothing else.
    expected = s.where(F.col("release_session").isin(list(chosen))) if chosen else s.limit(0)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    again = approx.sample_sessions(s, seed=11)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_sample_rate_per_source(spark, sf_mid):
    s = sessions_of(spark, sf_mid)
    sessions_per_source = Counter()
    for r in s.where(F.col("release_session").isNotNull()).select("sources", "release_session").distinct().collect():
        sessions_per_source[r["sources"]] += 1
    chosen = Counter()
    sample = approx.sample_sessions(s, seed=3)
    for r in sample.select("sources", "release_session").distinct().collect():
        chosen[r["sources"]] += 1
    for src, n in sessions_per_source.items():
        assert abs(chosen[src] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, src
