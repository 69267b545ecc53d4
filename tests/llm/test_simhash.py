"""Fingerprints and groups against a plain pairwise version, on rows made up here."""

import random

import xxhash
from pyspark.sql import functions as F

from admart.llm import simhash
from admart.operators.components import connected_components


def plain_fingerprint(text):
    words = [w for w in simhash_words(text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w]


def plain_groups(ids, prints, distance):
    group = {i: i for i in range(len(ids))}
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = {k: new if g == old else g for k, g in group.items()}
    return {ids[i]: min(ids[j] for j in group if group[j] == group[i]) for i in group}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}É x" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(80, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed"
            texts.append("\n".join(changed))
    return [*texts, None, "", " \t\n", "one", "ONE", "two words", "a b c", "long " * 50_000]


def test_groups_match_a_pairwise_comparison(spark):
    texts = made_up_texts()
    ids = [1000 - 3 * i for i in range(len(texts))]
    rows = [(i, t, None, "extra") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id string")
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_groups(ids, prints, 4)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in zip(ids, prints, strict=True)}
    assert {r.doc_id: r.component_id for r in got} == want
    kept = {r.doc_id for r in simhash.keep_first(docs).collect()}
    assert kept == set(want.values())


def test_crowded_blocks_give_the_same_groups(spark):
    rng = random.Random(7)
    for distance in (3, 4):
        values = {rng.getrandbits(64) for _ in range(3)}
        for v in list(values):
            for _ in range(25):
                v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
                values.add(v)
        values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
        want = plain_groups(values, [v % (1 << 64) for v in values], distance)
        fps = spark.createDataFrame([(v,) for v in values], "fp long")
        for crowd in (1, 256):
            found = {r.node: r.component for r in connected_components(simhash.links(fps, distance, crowd)).collect()}
            assert {v: found.get(v, v) for v in values} == want


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "other text")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert simhash.near_duplicates(docs.where(F.lit(False))).collect() == []


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    # Made-up rows: 1 is loaded twice, 5 names two texts, and some rows have no id.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (3, b, "x"), (5, c, None), (5, a, "x"), (None, b, "x"), (None, d, "x"), (None, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4], rows[7]], key=str)
    assert simhash.keep_first(docs.where("doc_id > 9")).collect() == []
