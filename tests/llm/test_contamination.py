"""Benchmark items in documents against a search of every window, on rows made up here."""

import random
import re
from collections import Counter

from admart.llm import contamination


def plain_search(text, item):
    words, own = (re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for t in (text, item))
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    best = 0.0
    for start in range(max(1, len(words) - len(own) + 1) if min(len(own), len(words)) >= 5 else 0):
        a, b = shingles(words[start : start + len(own)]), shingles(own)
        best = max(best, (a & b).total() / (a | b).total())
    return best


def test_finds_what_a_full_search_finds(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("bcdfghéklm") + rng.choice("aeiou") + rng.choice(["n", "r", "st", ""])
    items = [" ".join(word() for _ in range(n)) for n in (5, 6, 30, 30, 45, 80)] + ["too short item", "", None]
    texts = [None, "", "one word"]
    for i in range(260):
        body = [word() for _ in range(rng.randint(0, 200))]
        own = (items[i % 6]).split()
        for _ in range(i % 5):
            own[rng.randrange(len(own))] = "changed"
        if i % 4:
            at = rng.randint(0, len(body))
            body[at:at] = own
        texts.append(", ".join(body).upper() if i % 7 == 0 else " ".join(body))
    # Documents that are an item without some of its first or last words.
    texts += [" ".join(t.split()[a : len(t.split()) - b]) for t in items[:6] for a in range(3) for b in range(0, 12, 2)]
    texts.append(" ".join(word() for _ in range(60_000)) + " " + items[2])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(100 + i, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in contamination.contained_items(docs, bench).collect()}
    want = {(d, 100 + i): s for d, t in enumerate(texts[:-1]) for i, x in enumerate(items) if (s := plain_search(t, x)) >= 0.8 - 1e-9}
    want[len(texts) - 1, 102] = 1.0
    assert set(got) == set(want) and len(want) > 40
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    clean = contamination.without_items(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_many_items_take_several_passes_and_empty_tables_none(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 2)
    items = [f"item number {i} has these seven words" for i in range(5)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, "before " + t + " after") for i, t in enumerate(items)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, bench).collect()} == {(i, i) for i in range(5)}
    assert contamination.contained_items(docs, bench.limit(0)).collect() == []
    assert contamination.contained_items(docs.limit(0), bench).collect() == []


def test_rows_are_judged_by_their_own_text(spark):
    item = "this made up item has exactly nine words here"
    rows = [(1, f"before {item} after", "kept"), (1, "a clean text under the same id", "kept"), (None, item, "kept"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, similarity string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    clean = contamination.without_items(docs, bench)
    assert clean.columns == docs.columns and sorted(map(repr, (tuple(r) for r in clean.collect()))) == sorted(map(repr, [rows[1], rows[3]]))
    assert contamination.without_items(docs, bench.limit(0)).count() == 4


def test_portions_of_windows_change_nothing(monkeypatch):
    items = [" ".join(f"w{i}x{j}" for j in range(12)).encode() for i in range(40)]
    text = b" ".join(items * 5)
    piece = contamination.Piece(0, contamination.np.frombuffer(text, "u1"), contamination.np.array([0, len(text)]))
    index = contamination.Index(items, 0.8)
    whole = index.search(piece)
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", 100)
    assert index.search(piece) == whole and len(whole) == 40
