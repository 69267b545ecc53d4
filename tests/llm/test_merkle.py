"""The manifest against trees built row by row in Python."""

import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from admart.llm import merkle, queries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def enc(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(nodes):
    """(root, each leaf's siblings by level) of a list of leaves."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            paths[leaf].append("".join(run[: i % 3] + run[i % 3 + 1 :]))
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    """{(doc_id, text): (leaf, subroot, root, proof)} of rows (doc_id, source, lang, n_chars, text)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [(own := list(g), tree([sha(*map(enc, r)) for r in own])) for _, g in groupby(rows, key=lambda r: r[1])]
    root, upper = tree([t[0] for _, t in trees])
    return {
        (r[0], r[4]): (sha(*map(enc, r)), t[0], root, sha(*path, *above))
        for (own, t), above in zip(trees, upper) for r, path in zip(own, t[1])
    }


def docs(spark, tmp_path, rows):
    path = str(tmp_path / "tables")
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    df.select("*", F.lit("x").alias("node"), F.lit("y").alias("size")).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("count", [1, 3, 4, 700])
def test_manifest_matches_a_plain_tree(spark, tmp_path, count):
    rows = [(i * 7 % 1009, ["big", "big", None, "b", "é", "-", f"own{i}"][i % 7], None if i % 5 else "en", i, "a\nb" * (i % 4)) for i in range(count)]
    rows[0] = (*rows[0][:4], None)
    got = queries.document_manifest(spark, docs(spark, tmp_path, rows)).collect()
    wanted = expected(rows)
    by_id = {k[0]: (k[1], v) for k, v in wanted.items()}
    assert len(got) == count == len(by_id)
    for r in got:
        text, (leaf, subroot, root, proof) = by_id[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, proof)
        broken = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert r.verified is not broken and (r.folded_root == root) is not broken


def test_repeated_rows_and_missing_ids_are_leaves(spark, tmp_path):
    rows = [(None, None, None, None, None)] * 5 + [(3, "s", "en", 1, "a")] * 4 + [(3, "s", "en", 1, "b")]
    got = queries.document_manifest(spark, docs(spark, tmp_path, rows)).collect()
    assert len(got) == 10 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def test_an_empty_table_has_no_root(spark, tmp_path):
    assert queries.document_manifest(spark, docs(spark, tmp_path, [])).collect() == []
