"""The language field against brute force, and its accuracy on held-out rows made up here."""

import itertools
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from admart.llm import language


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    doc = np.array([0, 0, 0, 0, 0, 2, 2])
    want = np.zeros((7, 3))
    for words in (range(5), range(5, 7)):
        for labels in itertools.product(range(3), repeat=len(words)):
            total = sum(scores[w, x] for w, x in zip(words, labels)) + sum(moves[a, b] for a, b in itertools.pairwise(labels))
            for w, x in zip(words, labels):
                want[w, x] += np.exp(total)
    assert np.allclose(language.marginals(scores, moves, doc), want / want.sum(1, keepdims=True))


def test_lanes_do_not_change_long_texts(monkeypatch):
    rng = np.random.default_rng(2)
    scores, moves, doc = rng.normal(size=(700, 4)), rng.normal(size=(4, 4)), np.repeat([0, 1, 3], [500, 3, 197])
    short = language.marginals(scores, moves, doc)
    monkeypatch.setattr(language, "LANE", 1024)
    assert np.allclose(short, language.marginals(scores, moves, doc))


def test_many_languages_take_another_way_to_the_same_result(monkeypatch):
    rng = np.random.default_rng(3)
    scores, moves, doc = rng.normal(size=(300, 5)), rng.normal(size=(5, 5)), np.repeat([0, 1, 3, 4], [3, 200, 1, 96])
    by_lane = language.marginals(scores, moves, doc)
    monkeypatch.setattr(language, "LANE_LANGUAGES", 1)
    assert np.allclose(by_lane, language.marginals(scores, moves, doc))


def test_every_labelled_language_is_learned(spark):
    # 70 made-up languages of six syllables each; the later ones have fewer documents.
    rng = random.Random(6)
    syllable = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
    spoken = {f"l{i:02}": [syllable() for _ in range(6)] for i in range(70)}
    text = lambda s: " ".join("".join(rng.choices(s, k=2)) for _ in range(40))
    rows = [(text(s), x) for i, (x, s) in enumerate(spoken.items()) for _ in range(12 if i < 60 else 6)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == sorted(spoken)
    new = spark.createDataFrame([(text(s), x) for x, s in spoken.items()], "text string, lang string")
    assert sum(r.lang == r.lang_pred for r in language.predict(new, model).collect()) >= 67


def made_up_documents():
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ö"], "cc": ["th", "ing", "er", "ou"]}
    rows = []
    for i in range(300):
        lang = ["aa", "bb", "cc"][i % 3]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(2, 4))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang, "x"))
    return rows, syllables


def test_held_out_documents_odd_rows_and_clashing_columns(spark):
    rows, syllables = made_up_documents()
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 € --", "bb", "x"), (1003, rows[0][1], None, None)]
    long_text = (rows[0][1] + " ") * 3000 + rows[1][1]
    docs = spark.createDataFrame([*rows, *odd, (1004, long_text, None, "x"), rows[5]], "doc_id long, text string, lang string, score string")
    got = language.identify(docs.withColumn("held", language.held_out(F.col("doc_id")))).collect()
    assert len(got) == len(rows) + 6
    tested = [r for r in got if r.doc_id < 1000 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.held == (r in tested) for r in got if r.doc_id < 1000)
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in range(1000, 1005)] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in got)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} | {1003, 1004}


def test_a_text_that_switches_is_labelled_word_by_word():
    rows, _ = made_up_documents()
    model = language.fit([t.encode() for _, t, _, _ in rows], [x for _, _, x, _ in rows])
    text = (" ".join(["kalomi"] * 6) + " " + " ".join(["thinger"] * 4)).encode()
    piece = language.Piece(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    features, first, doc = language.word_features(piece)
    found = language.marginals(language.emissions(model.weights, features, first), model.transitions, doc)
    assert [model.languages[i] for i in found.argmax(1)] == ["aa"] * 6 + ["cc"] * 4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language.identify(docs).collect()] == [("und", 0.0)]
    assert language.identify(docs.where("doc_id > 1")).collect() == []


def test_long_texts_are_learned_from_start_to_end(spark):
    words = [f"w{i:04}" for i in range(3000)]
    texts = spark.createDataFrame([(" ".join(words),), ("short text",), ("x" * 5000,)], "text string")
    long, short, single = (r[0] for r in texts.select(language.spread_sample(F.col("text"))).collect())
    taken = long.split()
    assert short == "short text" and len(single) > 1900 and set(taken) <= set(words)
    assert taken == sorted(taken) and taken[0] == "w0000" or taken[0] == "w0001"
    assert taken[-1] >= "w2998" and {int(w[1:]) // 500 for w in taken} == set(range(6))


def test_columns_with_the_names_of_predictions_stay_when_documents_are_kept(spark):
    rows, _ = made_up_documents()
    docs = spark.createDataFrame([(i, t, x, "mine") for i, t, x, _ in rows], "doc_id long, text string, lang string, lang_pred string")
    assert {r.lang_pred for r in language.keep_identified(docs).collect()} == {"mine"}
