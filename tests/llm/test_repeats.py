"""Removal of repeated strings against counting every string, on rows made up here."""

import random
from collections import Counter

import pytest

from admart.llm import repeats


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("crowd", [2, 2000])
def test_matches_counting_every_string(spark, crowd):
    rng = random.Random(6)
    say = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [say(n) for n in (60, 63, 64, 70, 200, 900)]
    texts = [say(rng.randint(0, 150)) + "".join(rng.choice(shared) + say(rng.randint(0, 90)) for _ in range(rng.randint(0, 3))) for _ in range(80)]
    texts += [texts[3], shared[5] + "x", shared[5], None, "", "a" * 500, "ab" * 40, say(30), say(64), texts[7][1:], "long " * 9000]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, 64, crowd).collect()}
    want = dict(zip([i if i != 5 else None for i in range(len(texts))], plain_removal(texts, 64), strict=True))
    assert len(got) == len(texts)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want
    assert repeats.without_repeats(docs.limit(0), 64).collect() == []
