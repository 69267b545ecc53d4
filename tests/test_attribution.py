"""Registration attribution agrees with a brute-force search over all exposure pairs."""

from __future__ import annotations

import json
import random
from collections import Counter

from admart.model import SESSION_LOG_SCHEMA
from admart.plans.attribution import (
    BUCKET_MS,
    LOOKBACK_MS,
    registration_attribution,
    registration_attribution_by_creative,
)

DAY_MS = 24 * 3600 * 1000
BASE = 1772323200000  # 2026-03-01 00:00 UTC


def nulls_first(v):
    return (v is not None, v or "")


def brute_force(rows, creative=False):
    regs = [r for r in rows if r[1] == "06" and r[2] is not None and r[7] is not None]
    exps = [r for r in rows if r[1] == "03" and r[2] is not None and r[7] is not None]
    out = Counter()
    for r in regs:
        cands = [e for e in exps if e[2] == r[2] and r[7] - LOOKBACK_MS <= e[7] <= r[7]]
        if cands:
            key = lambda e: (e[7], nulls_first(e[4]), nulls_first(e[5]), *map(nulls_first, payload_ids(e[6])))
            best = min(cands, key=key)
            credit = payload_ids(best[6]) if creative else (best[4], best[5])
            out[(r[8], *credit)] += 1
        else:
            out[(r[8], "none", "none")] += 1
    return out


def session_row(status, device, source, channel, ct, exts="{}"):
    day = "2026-03-%02d" % (1 + (ct - BASE) // DAY_MS) if ct is not None else "2026-03-01"
    return ("rs1", status, device, "1", source, channel, exts, ct, day)


def payload_ids(exts):
    """(aid, matter_id) of an exposure payload as the job reads them; None for unreadable payloads."""
    try:
        obj = json.loads(exts)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(obj, dict):
        return None, None
    return obj.get("aid"), obj.get("matter_id")


def made_up_rows(seed: int):
    """Invented session rows: one hot device, ties, nulls and times on every boundary."""
    rng = random.Random(seed)
    rows = []
    sources = [None, "a", "b", " c"]
    channels = [None, "101", "102"]
    for _ in range(600):
        device = rng.choice(["hot", "hot", "hot", "d1", "d2", None])
        ct = BASE + rng.randrange(0, 20 * DAY_MS, rng.choice([1, 1000, BUCKET_MS // 4]))
        # Invented payloads: two ads and creatives, an empty object, a truncated one and none.
        exts = rng.choice(['{"aid":"a1","matter_id":"m1"}', '{"aid":"a2","matter_id":"m1"}', '{"aid":"a1"}', "{}", '{"aid":"a', None])
        rows.append(session_row("03", device, rng.choice(sources), rng.choice(channels), ct, exts))
        if rng.random() < 0.2:  # an exact-time twin with another payload, to exercise the tie rule
            rows.append(session_row("03", device, rows[-1][4], rows[-1][5], ct, '{"aid":"a0","matter_id":"m9"}'))
    for _ in range(120):
        device = rng.choice(["hot", "hot", "d1", "d2", "d3", None])
        ct = BASE + rng.randrange(0, 22 * DAY_MS, rng.choice([1, BUCKET_MS]))
        rows.append(session_row("06", device, None, None, ct))
    # A registration exactly seven days after an exposure, and one at the exposure's own time.
    rows.append(session_row("03", "edge", "x", "1", BASE + DAY_MS))
    rows.append(session_row("06", "edge", None, None, BASE + DAY_MS + LOOKBACK_MS))
    rows.append(session_row("06", "edge", None, None, BASE + DAY_MS))
    rows.append(session_row("06", "edge", None, None, BASE + DAY_MS + LOOKBACK_MS + 1))
    rows.append(session_row("06", "edge", None, None, None))
    # Repeated registrations count once each.
    rows.extend([session_row("06", "edge", None, None, BASE + 2 * DAY_MS)] * 3)
    return rows


def test_attribution_matches_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SESSION_LOG_SCHEMA)
        got = Counter(
            {(r["bdp_day"], r["sources"], r["channels"]): r["registrations"] for r in registration_attribution(df).collect()}
        )
        assert got == brute_force(rows)


def test_creative_attribution_matches_brute_force(spark):
    for seed in (3, 4):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SESSION_LOG_SCHEMA)
        got = Counter(
            {(r["bdp_day"], r["aid"], r["matter_id"]): r["registrations"]
             for r in registration_attribution_by_creative(df).collect()}
        )
        assert got == brute_force(rows, creative=True)
