"""Nearest neighbours against all inner products."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from admart.llm import multi_index, queries

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asked, neighbours):
    """{query: [(id, score)]} by comparing every query with every row."""
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for i in asked:
        scores = (m * m[ids == i][0]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:neighbours]
        found[i] = [(int(ids[k]), float(scores[k])) for k in order]
    return found


def lists(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def recall(got, wanted):
    return np.mean([len({i for i, _ in got.get(q, [])} & {i for i, _ in w}) / len(w) for q, w in wanted.items()])


@pytest.mark.parametrize("pack", [50, 8192])
def test_neighbours_are_found_with_exact_scores(spark, monkeypatch, pack):
    monkeypatch.setattr(multi_index, "PACK", pack)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 10))
    m = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 10)) / 2).astype(np.float32)
    m[400:900] = m[400]  # one vector in a third of all rows
    rows = [(i, v) for i, v in enumerate(m.tolist())]
    odd = [(2000, None), (2001, [0.0] * 10), (2002, [None] + [1.0] * 9), (2003, [float("inf")] * 10), (2004, [1.0]), (None, m[3].tolist())]
    df = spark.createDataFrame([(i, v, "taken") for i, v in rows + odd + rows[:5]], SCHEMA)
    got = lists(multi_index.search(df, df.where("vec_id % 20 = 0"), 7))
    wanted = brute_force(rows, range(0, 1500, 20), 7)
    assert set(got) == set(wanted) and all(len(x) == 7 for x in got.values())
    assert recall(got, wanted) >= 0.9
    assert [i for i, _ in got[500] if 400 <= i < 900] == [i for i, _ in wanted[500] if 400 <= i < 900] != []
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in found], [m[i].astype(float) @ m[q].astype(float) for i, _ in found], rtol=1e-12)


def test_few_vectors_give_all_others(spark):
    df = spark.createDataFrame([(20, [1.0, 0.5], ""), (1, [2.0, 0.0], ""), (2, [2.0, 0.0], ""), (40, [-1.0, 0.0], "")], SCHEMA)
    assert lists(multi_index.search(df, df.where("vec_id % 20 = 0"))) == {
        20: [(1, 2.0), (2, 2.0), (40, -1.0)], 40: [(20, -1.0), (1, -2.0), (2, -2.0)],
    }
    assert lists(multi_index.search(df.where("vec_id = 20"), df)) == {1: [(20, 2.0)], 2: [(20, 2.0)], 40: [(20, -1.0)]}
    assert multi_index.search(df.limit(0), df).collect() == []


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_recall_on_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "embeddings.parquet"))
    rows = [(i, v) for i, v in zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()) if v and None not in v and np.isfinite(v).all() and any(v)]
    asked = [i for i, _ in rows if i is not None and i % 20 == 0]
    got = lists(queries.nearest_embeddings(spark, data_dir))
    assert recall(got, brute_force([r for r in rows if r[0] is not None], asked, 20)) >= 0.9
