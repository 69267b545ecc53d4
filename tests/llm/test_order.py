"""Shards, mixing order and token files, on rows made up here."""

import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from admart.llm import mixing, sharding, tokens


def test_the_curve_visits_neighbours(spark):
    side = spark.range(8)
    cells = side.toDF("x").join(side.toDF("y"), F.lit(True)).join(side.toDF("z"), F.lit(True))
    path = [(r.x, r.y, r.z) for r in sharding.with_curve(cells, ["x", "y", "z"], bits=3).orderBy("curve").collect()]
    assert len(set(path)) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_gapless_and_narrow(spark):
    rng = random.Random(1)
    rows = [(i % 900, rng.choice([None, 5, 100, 100, 100, 90_000]), rng.choice("ab")) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, size long, shape string")
    axes = {"size": sharding.by_size(F.col("size")), "shape": sharding.by_value(F.col("shape"))}
    got = sharding.shards(df, axes, ["doc_id", "size"], 7).collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(7)) and {len(x) for x in by_shard.values()} == {143, 144}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    assert sum(len({(r.size, r.shape) for r in x}) for x in by_shard.values()) <= 20
    few = sharding.shards(df.limit(3), axes, ["doc_id", "size"], 7).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert sharding.shards(df.limit(0), axes, ["doc_id", "size"], 7).collect() == []


WEIGHTS = [
    {"a": 1},
    {"a": 1, "b": 1, "c": 1},
    {"a": 0.7, "b": 0.2999, "c": 0.0001},
    {str(i): random.Random(i).paretovariate(0.7) for i in range(64)},
]


@pytest.mark.parametrize("weights", WEIGHTS)
def test_no_source_is_ever_a_block_off_its_weight(weights):
    slots, total = 50_000, sum(map(Fraction, weights.values()))
    run = mixing.Run(list(weights.values()), [slots] * len(weights))
    due = [float(Fraction(w) / total) for w in weights.values()]
    count = np.zeros((slots + 1, len(weights)))
    whole = list(run.order(0, slots))
    for slot, (s, k) in enumerate(whole):
        count[slot + 1] = count[slot]
        assert count[slot, s] == k
        count[slot + 1, s] += 1
    assert np.abs(count - np.arange(slots + 1)[:, None] * due).max() < 1
    # Stretches that are computed on their own fit together.
    assert all(list(run.order(i, i + 50)) == whole[i : i + 50] for i in (1, 63, 64, 777, 30_000, 49_950))


def test_slots_go_on_when_sources_run_out(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 100)
    rng = random.Random(4)
    for n in (1, 2, 3, 12):
        blocks = {str(i): rng.choice([0, 1, 7, 90, 300]) for i in range(n)} | {"last": 500}
        weights = {s: rng.choice([1, 1, 0.3, 9]) for s in blocks}
        rows = mixing.slots(spark, mixing.phases(weights, blocks)).orderBy("slot").collect()
        assert [r.slot for r in rows] == list(range(sum(blocks.values())))
        assert all([r.block for r in rows if r.stream == s] == list(range(k)) for s, k in blocks.items())


@pytest.mark.parametrize("few_blocks", [0, mixing.FEW_BLOCKS])
def test_every_document_is_placed_once_and_sources_follow_their_weights(spark, monkeypatch, few_blocks):
    monkeypatch.setattr(mixing, "FEW_BLOCKS", few_blocks)
    rng = random.Random(2)
    rows = [(i, "x" * 99, "big" if i % 3 else rng.choice(["u", "v", None])) for i in range(6000)]
    rows += [(6000, None, "u"), (6001, "", None), (6002, "y" * 5000, "v"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = mixing.schedule(docs, {"big": 2, "u": 1, "v": 1}, block_bytes=1000).orderBy("slot", "start", "stream").collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((i, t) for i, t, _ in rows)
    first = [r for r in placed if r.slot < 200]
    share = Counter(r.stream for r in first)
    assert abs(share["big"] / len(first) - 0.4) < 0.03 and abs(share["u"] / len(first) - 0.2) < 0.03
    mixed = mixing.mixed(docs, {"big": 2, "u": 1, "v": 1}, block_bytes=1000)
    assert mixed.columns == docs.columns
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in placed]
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_each_of_many_small_sources_keeps_its_share(spark):
    # Documents of 100 bytes from 150 sources that all run out together.
    weights = {f"s{i}": 1.0 + i % 4 for i in range(150)}
    names = [s for s, w in weights.items() for _ in range(int(20 * w))]
    docs = spark.createDataFrame([(i, "x" * 99, s) for i, s in enumerate(names)], "doc_id long, text string, source string")
    placed = mixing.schedule(docs, weights, block_bytes=1000).orderBy("slot", "start", "stream").collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(names)))
    seen, total = Counter(), sum(weights.values())
    for n, r in enumerate(placed, 1):
        seen[r.source] += 100
        if n % 50 == 0:
            assert all(abs(seen[s] - 100 * n * w / total) < 1000 for s, w in weights.items())
    tempered = mixing.schedule(docs, mixing.tempered_weights(docs), block_bytes=1000)
    assert tempered.count() == len(names)


def small_tokenizer(path):
    letters = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz.,!?'0123456789é<>|")}
    tokenizer = Tokenizer(models.BPE(vocab=letters | {"th": 60, "the": 70_000}, merges=[("t", "h"), ("th", "e")]))
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(path))
    return tokenizer


def test_token_files_round_trip(spark, tmp_path):
    tokenizer = small_tokenizer(tmp_path / "t.json")
    texts = ["The theme, Th!", None, "", " \n ", "É é x y", "the " * 90_000, "a\x1cb"]
    rows = [(i, t, i) for i, t in zip([50, 3, 17, -4, 9, 8, 50], texts, strict=True)]
    docs = spark.createDataFrame([*rows, (None, "null id", 1)], "doc_id long, text string, start int")
    tokens.write_tokens(docs, str(tmp_path / "out"), str(tmp_path / "t.json"), end_id=2)
    got = sorted(tokens.read_tokens(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    want = sorted([(-10**9, "null id"), *((i, t or "") for i, t, _ in rows)])
    start = 0
    for r, (doc_id, text) in zip(got, want, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id if doc_id > -(10**9) else None, start, len(ids))
        assert zlib.crc32(bytes(r.ids)) == zlib.crc32(ids.tobytes())
        start += len(ids)
    tokens.write_tokens(docs.limit(0), str(tmp_path / "none"), str(tmp_path / "t.json"), end_id=2)
    assert tokens.read_tokens(spark, str(tmp_path / "none")).collect() == []


def test_special_tokens_are_told_by_their_case(tmp_path):
    tokenizer = small_tokenizer(tmp_path / "t.json")
    tokenizer.add_special_tokens(["<|end|>"])
    encoder = tokens.WordEncoder(tokenizer.to_str())
    texts = ["The end<|end|> of THE <|END|> text", "<|End|>", "the <|end|>", "The"]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode([t.encode() for t in texts]) == want and want[1] != want[2][-4:]


class Recorder:
    """A tokenizer that notes the words of the lines it encodes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, set()

    def encode_batch(self, lines, **options):
        self.words.update(" ".join(lines).split())
        return self.tokenizer.encode_batch(lines, **options)


@pytest.mark.parametrize("together", [True, False])
def test_words_of_letters_go_straight_to_the_model(tmp_path, together):
    tokenizer = small_tokenizer(tmp_path / "t.json")
    if not together:
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Whitespace(), pre_tokenizers.Split("h", "isolated")])
    encoder = tokens.WordEncoder(tokenizer.to_str())
    encoder.tokenizer = lines = Recorder(encoder.tokenizer)
    texts = ["The theme, th! the...", "th3 é thé, it's the'", "É e\u0301 the.the ?! theme", ""]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode([t.encode() for t in texts]) == want
    assert lines.words.isdisjoint({"the", "theme", "theme,", "th!", "thé,"}) == together and "th3" in lines.words
