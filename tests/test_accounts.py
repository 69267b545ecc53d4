"""Accounts on devices at a moment, tiers held then, device profiles and registration delays, on made-up rows."""

from __future__ import annotations

import random

from admart.model import DAY, SESSION_LOG_SCHEMA
from admart.plans import accounts, detail, devices, loyalty
from admart.sources import read_table

START, DAY_MS = 1772323200000, 86_400_000


def test_the_account_at_each_moment(spark):
    rng = random.Random(7)
    signed = {("d", START + rng.randrange(100) * 1_000_000): f"u{i}" for i in range(30)}
    events = [("d", START + rng.randrange(-5, 110) * 1_000_000, i) for i in range(200)] + [("other", START, 999)]
    sign_ins = spark.createDataFrame([(d, u, t) for (d, t), u in signed.items()] * 2, "device_num string, users string, bound_ct long")
    frame = spark.createDataFrame(events, "device_num string, ct long, i long")
    past = {r.i: r.users for r in accounts.with_account(frame, sign_ins).collect()}
    coming = {r.i: r.users for r in accounts.with_account(frame, sign_ins, upcoming=True).collect()}
    times = sorted(t for _, t in signed)
    for d, ct, i in events:
        before, after = [t for t in times if t <= ct and d == "d"], [t for t in times if t >= ct and d == "d"]
        assert past[i] == (signed["d", before[-1]] if before else None)
        assert coming[i] == (signed["d", after[0]] if after else None)


def test_only_earlier_days_decide_the_tier_of_an_exposure(spark):
    shown = [("s", "03", "d", "1", "a", "1", None, START + k * DAY_MS, f"2026-03-0{k + 1}") for k in (0, 1, 2)]
    scores = spark.createDataFrame([("u", 5000, "2026-03-02"), ("u", 20000, "2026-03-03")], f"user string, score long, {DAY} string")
    sign_ins = spark.createDataFrame([("d", "u", START + 1)], "device_num string, users string, bound_ct long")
    got = accounts.exposures_by_user_tier(spark.createDataFrame(shown, SESSION_LOG_SCHEMA), sign_ins, scores)
    gold = loyalty.tier_of(accounts.F.lit(5000))
    level = spark.range(1).select(gold).first()[0]
    assert {(r[DAY], r.ulevel) for r in got.collect()} == {("2026-03-01", "no user"), ("2026-03-02", "inactive"), ("2026-03-03", level)}


def test_accounts_of_exposures_are_found_once(spark):
    # Made-up rows: one exposure without a source and one of a device that nobody signed in on, each there twice.
    shown = [("s", "03", "d", "1", None, "1", None, START + DAY_MS, "2026-03-02"), ("s", "03", "e", "1", "a", "1", None, START, "2026-03-02")] * 2
    scores = spark.createDataFrame([("u", 0, "2026-03-01"), (None, 5, "2026-03-01")], f"user string, score long, {DAY} string")
    sign_ins = spark.createDataFrame([("d", "u", START)] * 2, "device_num string, users string, bound_ct long")
    got = accounts.exposures_by_user_tier(spark.createDataFrame(shown, SESSION_LOG_SCHEMA), sign_ins, scores)
    level = spark.range(1).select(loyalty.tier_of(accounts.F.lit(0))).first()[0]
    assert {tuple(r) for r in got.collect()} == {("2026-03-02", None, level, 2, 1), ("2026-03-02", "a", "no user", 2, 1)}
    # What is left to do starts from the accounts found, not from the session log or the sign-ins.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "release_status" not in plan and "bound_ct" not in plan


def test_profiles_are_the_same_for_any_order_of_days(spark, odd_dir):
    customers = detail.customer_detail(read_table(spark, odd_dir, "release_session_log"))
    half = devices.profile_state(customers.where(f"{DAY} < '2026-03-12'")), devices.profile_state(customers.where(f"{DAY} >= '2026-03-12'"))
    rows = lambda state: sorted(map(repr, devices.profiles(state).collect()))
    whole = rows(devices.profile_state(customers))
    assert rows(devices.merge_profiles(*half)) == rows(devices.merge_profiles(half[1], half[0])) == whole
    assert rows(devices.merge_profiles(devices.profile_state(customers), half[0])) == whole


def test_devices_count_only_while_they_are_watched(spark):
    row = lambda device, status, day: ("s", status, device, "1", "a", "1", None, START + day * DAY_MS, "2026-03-01")
    # Two devices watched for ten days, one of which registers after four; one watched for two days; one never exposed.
    rows = [row("a", "03", 0), row("a", "06", 4), row("b", "03", 0), row("c", "03", 8), row("x", "06", 1), row("a", "06", -1), row("b", "01", 10)]
    got = devices.registration_delay_curve(spark.createDataFrame(rows, SESSION_LOG_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(4, 2, 1, 0.5)]
