"""Rule statistics against a plain version, and the forest on held-out rows made up here."""

import random
import re

from admart.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside))


def made_up_text(rng, junk=False):
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 120))]
    return "\n".join([" ".join(w.upper() + "$$$ !!" if junk else w for w in words[i : i + 15]) for i in range(0, len(words), 15)])


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng, i % 10 == 0) for i in range(400)]
    odd = [None, "", "\n\n \n", "a\n\na\r\na \na", "[x] y #*$%&|<>", "a b c d e f g h " * 3, "a b c d e f g h i a b c d e f g h " + made_up_text(rng), "w " * 30_000, " x\x1cy"]
    rows = [(i, t, "n") for i, t in enumerate([*texts, *odd])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 200)] + [(1, 1), (900, 0), (3, None)], "doc_id long, quality int")
    got = quality.judge(docs, labels).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        if len(rows[r.doc_id][1] or "") < 20_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(rows[r.doc_id][1]), rows[r.doc_id][1]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    held_out = [r for r in got if 200 <= r.doc_id < 400]
    assert sum(r.kept == (r.doc_id % 10 != 0) for r in held_out) >= 0.95 * len(held_out)


def test_doubled_words_and_odd_word_lengths_are_found(spark):
    # Made-up junk: every word twice, or words run together.
    rng = random.Random(9)
    texts = [made_up_text(rng) for _ in range(300)]
    for i in range(0, 300, 10):
        words = texts[i].split()
        texts[i] = " ".join(f"{w} {w}" for w in words) if i % 20 else " ".join(w * 5 for w in words)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(150)], "doc_id long, quality int")
    held_out = [r for r in quality.judge(docs, labels).collect() if r.doc_id >= 150]
    assert sum(not r.kept for r in held_out if r.doc_id % 10 == 0) >= 13
    assert sum(r.kept for r in held_out if r.doc_id % 10) >= 125


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(i, made_up_text(random.Random(i))) for i in range(5)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in quality.judge(docs, none).collect())
    assert quality.judge(docs.where("doc_id > 9"), none).collect() == []
