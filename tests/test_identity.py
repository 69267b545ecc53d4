"""Device identity components agree with a union-find over the same edges; person counts obey their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY, SESSION_LOG_SCHEMA
from admart.plans import detail, identity, marts
from admart.sources import read_table


def union_find_components(devices, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in devices:
        find(("d", d))
    for d, c in edges:
        a, b = find(("d", d)), find(("c", c))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        devs = [n[1] for n in nodes if n[0] == "d"]
        cards = [n for n in nodes if n[0] == "c"]
        for d in devs:
            out[d] = (min(devs), len(devs), len(cards))
    return out


def check_components(cd):
    edges = [(r["device_num"], r["idcard"]) for r in identity.identity_edges(cd).collect()]
    devices = [r["device_num"] for r in cd.where(F.col("device_num").isNotNull()).select("device_num").distinct().collect()]
    expected = union_find_components(devices, edges)
    got = {
        r["device_num"]: (r["component_id"], r["component_devices"], r["component_idcards"])
        for r in identity.device_components(cd).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_components_match_union_find(spark, request, folder):
    cd = detail.customer_detail(read_table(spark, request.getfixturevalue(folder), "release_session_log"))
    check_components(cd)


def test_components_on_a_chain(spark):
    # Invented rows: devices linked in a chain through shared id cards, plus a device with a malformed card.
    cards = ["110101199001011234", "110101199002021234", "110101199003031234"]
    rows = []
    for i, (a, b) in enumerate([("d4", cards[0]), ("d3", cards[0]), ("d3", cards[1]), ("d2", cards[1]), ("d2", cards[2]), ("d1", cards[2])]):
        rows.append((f"s{i}", "01", a, "1", "feed", "101", '{"idcard":"%s"}' % b, 1772323200000 + i, "2026-03-01"))
    rows.append(("s9", "01", "d5", "1", "feed", "101", '{"idcard":"not-a-card"}', 1772323200000, "2026-03-01"))
    cd = detail.customer_detail(spark.createDataFrame(rows, SESSION_LOG_SCHEMA))
    got = {r["device_num"]: (r["component_id"], r["component_devices"], r["component_idcards"])
           for r in identity.device_components(cd).collect()}
    assert got == {d: ("d1", 4, 3) for d in ["d1", "d2", "d3", "d4"]} | {"d5": ("d5", 1, 0)}


def test_persons_by_channel_laws(spark, sf_small):
    cd = detail.customer_detail(read_table(spark, sf_small, "release_session_log"))
    persons = identity.persons_by_channel(cd, identity.device_components(cd)).collect()
    channel = {tuple(r[k] for k in [DAY, *CHANNEL_KEY]): r["user_count"] for r in marts.customers_by_channel(cd).collect()}
    for r in persons:
        assert r["persons"] <= r["devices"]
        assert channel[tuple(r[k] for k in [DAY, *CHANNEL_KEY])] == r["devices"]
