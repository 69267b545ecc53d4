"""Audience reports on small made-up logs, and how their work is spread."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from admart.model import DAY, SESSION_COLUMNS, SESSION_LOG_SCHEMA
from admart.operators.running import last_before, total_before
from admart.plans import audience, late
from admart.sources import read_table

START = 1772323200000  # 2026-03-01 00:00 UTC


def row(session="s", status="03", device="d", source="a", channel="1", ad="x", at=0, day="2026-03-01"):
    return (session, status, device, "1", source, channel, f'{{"aid":"{ad}"}}' if ad else None, None if at is None else START + at, day)


def log(spark, rows):
    return spark.createDataFrame(rows, SESSION_LOG_SCHEMA)


def test_last_click_ties_follow_source_channel_and_ad_for_any_order(spark):
    clicks = [
        row(status="04", at=5, source="b", channel="1"), row(status="04", at=5, source="a", channel="2", ad="y"),
        row(status="04", at=5, source="a", channel="2", ad=None), row(status="04", at=None, source=None), row(status="04", at=5, source="a", channel="3", ad=None),
    ]
    for seed in range(4):
        rows = random.Random(seed).sample(clicks * 2, 10)
        assert [tuple(r) for r in audience.retargeting_audience(log(spark, rows)).collect()] == [("d", 5, START + 5, "a", "2", None)]


def test_registered_devices_and_old_clicks_are_left_out(spark):
    rows = [
        row(status="04", device="old", day="2026-03-01"), row(status="04", device="new", day="2026-03-02"), row(day="2026-03-08"),
        row(status="04", device="member", day="2026-03-08"), row(status="06", device="member", day="2026-02-01"), row(status="04", device="", day="2026-03-08"),
    ]
    assert [r.device_num for r in audience.retargeting_audience(log(spark, rows)).collect()] == ["new"]
    assert audience.retargeting_audience(log(spark, [])).collect() == []


def test_overlap_equals_a_count_of_devices_in_both(spark):
    rng = random.Random(5)
    seen = [(f"d{rng.randrange(60)}", rng.choice(["A", "a", " a", "b", "c", None])) for _ in range(300)]
    got = audience.source_audience_overlap(log(spark, [row(device=d, source=s) for d, s in seen])).collect()
    reached = {s: {d for d, x in seen if x == s} for _, s in seen if s is not None}
    wanted = {(a, b): len(reached[a] & reached[b]) for a in reached for b in reached if a < b and reached[a] & reached[b]}
    assert {(r.source_a, r.source_b): r.shared_devices for r in got} == wanted
    assert all((r.reach_a, r.share_b) == (len(reached[r.source_a]), r.shared_devices / len(reached[r.source_b])) for r in got)


def test_reach_plan_takes_the_placement_with_most_new_devices(spark):
    rng = random.Random(7)
    seen = [(f"d{int(rng.paretovariate(0.5)) % 80}", rng.choice(["A", "a", "é", "", None]), rng.choice(["1", "2", None])) for _ in range(260)]
    reached = {p: {d for d, *x in seen if tuple(x) == p} for p in {(s, c) for _, s, c in seen}}
    wanted, have = [], set()
    while True:
        place = min(reached, key=lambda p: (-len(reached[p] - have), [(x is not None, x or "") for x in p]))
        new = reached[place] - have
        if not new:
            break
        have |= new
        wanted.append((len(wanted) + 1, *place, len(reached[place]), len(new), len(have), len(have) / len({d for d, *_ in seen})))
    sessions = log(spark, [row(device=d, source=s, channel=c) for d, s, c in seen + seen[:9]] + [row(device=None), row(status="3", device="z")])
    for few_sets in (0, 20, audience.FEW_SETS):
        assert [tuple(r) for r in audience.reach_plan(sessions, few_sets).orderBy("step").collect()] == wanted
    assert audience.reach_plan(log(spark, [])).collect() == []


def test_running_values_over_sliced_groups(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot", "hot", "hot", None]), i, i // 7, rng.choice([None, None, i])) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t long, slice long, v long")
    got = last_before(total_before(df, ["g"], "slice", ["t"], F.lit(1), "n"), ["g"], "slice", ["t"], F.col("v"), "last")
    count, last, wanted = Counter(), {}, {}
    for g, t, _, v in rows:
        last[g] = last.get(g) if v is None else v
        wanted[t] = (count[g], last[g])
        count[g] += 1
    assert {r.t: (r.n, r["last"]) for r in got.collect()} == wanted


def test_a_device_is_numbered_in_many_tasks(spark):
    hours = 40
    exposures = [row(session=f"s{i}", device="hot", at=i * 1_800_000) for i in range(2 * hours)]
    result = audience.click_rate_by_frequency(log(spark, exposures + [row(session="s7", status="04", at=7 * 1_800_000)]))
    assert {(r.exposure_number, r.exposures, r.clicked) for r in result.collect()} == {(i + 1, 1, int(i == 7)) for i in range(2 * hours)}
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    # Every window that orders exposures by their time works on one hour of a device or session, which the slice key names.
    ordered = [spec.split(" ASC")[0] for spec in plan.split("windowspecdefinition(")[1:] if " ct#" in spec.split(" ASC")[0]]
    assert len(ordered) >= 2 and all("_slice_key#" in spec for spec in ordered)


def test_a_batch_already_in_the_log_restates_nothing(spark, odd_dir):
    base, batch = (read_table(spark, odd_dir, t) for t in ("release_session_log", "release_session_late"))
    changed = late.channel_restatement(base, batch)
    assert changed.count() > 0 and changed.where("users_after < users_before or exposed_after < exposed_before").count() == 0
    merged = late.merge_late_rows(base, batch)
    assert late.channel_restatement(merged, batch).count() == 0
    same = base.limit(50).select(*SESSION_COLUMNS, F.current_timestamp().alias("load_ts"))
    assert late.channel_restatement(base, same).select(DAY).count() == 0
