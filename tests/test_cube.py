"""The split exact-distinct cube agrees with a brute-force count over every subset of the key."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY
from admart.operators import exact_distinct_cube
from admart.operators.cube import cell_counts
from admart.sources import read_table


def brute_force(rows, columns):
    out = {}
    n = len(columns)
    for k in range(n + 1):
        for kept in combinations(range(n), k):
            gid = sum(1 << (n - 1 - i) for i in range(n) if i not in kept)
            cells = {}
            for day, *vals, item, w in rows:
                key = (day, gid, *[vals[i] if i in kept else None for i in range(n)])
                items, weight = cells.setdefault(key, (set(), [0]))
                if item is not None:
                    items.add(item)
                weight[0] += w
            for key, (items, weight) in cells.items():
                out[key] = (len(items), weight[0])
    return out


def test_cube_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        day = rng.choice(["2026-03-01", "2026-03-02"])
        # Most items sit in one cell per day; a few wander over several, some values are null.
        item = rng.choice([f"i{rng.randrange(60)}", "wanderer", "wanderer", None])
        a = rng.choice(["x", "y", None])
        b = rng.choice(["1", "2"]) if item != "wanderer" else rng.choice(["1", "2", "3"])
        c = rng.choice(["p", ""])
        rows.append((day, a, b, c, item, rng.randrange(1, 4)))
    per_item = {}
    for day, a, b, c, item, w in rows:
        key = (day, a, b, c, item)
        per_item[key] = per_item.get(key, 0) + (w if item is not None else 0)
    grouped = [(*k, v) for k, v in per_item.items()]
    df = spark.createDataFrame(grouped, "bdp_day string, a string, b string, c string, item string, w long")
    cube = exact_distinct_cube(df, ["a", "b", "c"], "item", weight="w", distinct_name="n", weight_name="w")
    got = {
        (r["bdp_day"], r["grouping_id"], r["a"], r["b"], r["c"]): (r["n"], r["w"])
        for r in cube.select("bdp_day", F.col("grouping_id").cast("int").alias("grouping_id"), "a", "b", "c", "n", "w").collect()
    }
    assert got == brute_force(grouped, ["a", "b", "c"])


def test_items_in_many_cells_are_counted_once_per_cell(spark):
    columns = ["a", "b", "c", "d", "e", "f"]
    rng = random.Random(8)
    rows = {("2026-03-01", *[rng.choice(["x", "y", None]) for _ in columns], rng.choice(["wide", "i1", "i2", "i3", None]), 1) for _ in range(300)}
    rows |= {("2026-03-01", "x", "x", "x", "x", "x", v, f"j{i}", 1) for i in range(20) for v in "xyz"}
    df = spark.createDataFrame(list(rows), "bdp_day string, " + ", ".join(f"{c} string" for c in columns) + ", item string, w long")
    cube = exact_distinct_cube(df, columns, "item", weight="w", distinct_name="n", weight_name="w")
    got = {(r["bdp_day"], r["grouping_id"], *[r[c] for c in columns]): (r["n"], r["w"]) for r in cube.collect()}
    assert cube.count() == len(got)
    assert got == brute_force(rows, columns)


def test_what_is_summed_up_the_cube_does_not_grow_with_the_items(spark):
    def counted(n_items):
        rows = [("2026-03-01", a, "1", f"i{i}", 1) for i in range(n_items) for a in ("x", "y")]
        counts, many = cell_counts(spark.createDataFrame(rows, "bdp_day string, a string, b string, item string, _w long"), ["a", "b"], "item", 32)
        assert many.count() == 0
        return counts.count()

    assert counted(200) == counted(5) == 2


def test_rows_are_read_once_and_all_cells_are_summed_where_they_lie(spark, sf_small):
    per_item = read_table(spark, sf_small, "release_session_log").select(DAY, *CHANNEL_KEY, "device_num").distinct()
    # Without adaptive execution the plan shows which shuffles are used twice before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = exact_distinct_cube(per_item, CHANNEL_KEY, "device_num")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan.split("Union")[0]
