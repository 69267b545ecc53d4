"""Document quality from rule statistics and an isolation forest.

Plain rules reject documents that are too short or repeat themselves. The
statistics behind the rules, taken per word or character, also go to an
isolation forest: documents that few random splits set apart from the rest are
anomalous. The score from which a document counts as anomalous is calibrated
on rows labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.spans import Piece, byte_set, find_spans, hash_spans, mix, per_doc, pieces, repeated, window_hashes

#: Documents that the forest is grown from, chosen by a hash of their id.
SAMPLE_DOCS = 20_000
TREES = 128
#: Documents in each tree, and the depth at which such a tree ends.
TREE_DOCS, DEPTH = 256, 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Rates are rounded down to this step: in most texts they are zero, and the forest would take any trace for rare.
RATE_STEP = 0.25
#: The step for the share of words equal to the word before them, which is small in any usual text.
DOUBLED_STEP = 0.05

_SPACE = byte_set(b" \t\n\v\f\r")
_SYMBOL = byte_set(b"#*$%&|<>")
_UPPER = byte_set(bytes(range(65, 91)))
_STRESS = byte_set(b"!?")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["symbols", "capitals", "stress", "repeats", "line_repeats", "doubled", "log_word_length"]


def count_piece(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """(counts, rates), one row per text with the columns ``COUNTS`` and ``RATES``."""
    data, n = piece.data, len(piece.bounds) - 1
    in_word = ~_SPACE[data]
    words = find_spans(piece, in_word)
    n_words = np.bincount(words.doc, minlength=n)
    word_chars = per_doc(piece, in_word & (data & 0xC0 != 0x80))
    n_symbols = per_doc(piece, _SYMBOL[data])

    lines = find_spans(piece, data != 10)
    with_word = np.diff(np.r_[0, np.cumsum(in_word)][np.stack([lines.start, lines.end], 1)], axis=1)[:, 0] > 0
    lines = type(lines)(*(x[with_word] for x in lines))
    keys = hash_spans(data, lines) ^ mix(lines.doc.astype(np.uint64) + np.uint64(1))
    n_lines = np.bincount(lines.doc, minlength=n)
    first_of = np.unique(keys, return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(lines.doc[first_of], minlength=n)

    word_keys = hash_spans(data, words)
    doubled = (word_keys[1:] == word_keys[:-1]) & (words.doc[1:] == words.doc[:-1])
    n_doubled = np.bincount(words.doc[1:][doubled], minlength=n)

    windows = window_hashes(word_keys, REPEAT_WINDOW)
    own = words.doc[: len(windows)] == words.doc[len(words.doc) - len(windows) :]
    at = np.flatnonzero(own)
    found = at[repeated(windows[at] ^ mix(words.doc[at].astype(np.uint64) + np.uint64(1)))]
    cover = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + REPEAT_WINDOW, -1)
    n_repeat = np.bincount(words.doc[np.cumsum(cover[:-1]) > 0], minlength=n)

    counts = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], 1)
    some = np.maximum(n_words, 1)
    rates = [
        n_symbols / some,
        per_doc(piece, _UPPER[data]) / np.maximum(word_chars, 1),
        per_doc(piece, _STRESS[data]) / some,
        n_repeat / some,
        n_dup_lines / np.maximum(n_lines, 1),
    ]
    rates.append(n_doubled / some * (RATE_STEP / DOUBLED_STEP))
    rates.append(np.log(np.maximum(word_chars, 1) / some))
    return counts, np.floor(np.stack(rates, 1) / RATE_STEP) * RATE_STEP


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts..., rates): the rule statistics of every whole text; a null text has none of anything."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                counts, rates = count_piece(piece)
                ids = batch["doc_id"].slice(piece.first_row, len(counts))
                lists = pa.ListArray.from_arrays(np.arange(0, rates.size + 1, rates.shape[1], dtype=np.int32), rates.ravel())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, counts.astype(np.int64).T.copy()), lists], ["doc_id", *COUNTS, "rates"])

    given = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return given.mapInArrow(rows, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, rates array<double>")


@dataclass
class Forest:
    """Complete binary trees: split column and value per inner node, path length per leaf."""

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1; about 0.5 is usual and more is easier to isolate."""
        total = np.zeros(len(rows))
        for column, value, path in zip(self.column, self.value, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), column[node]] >= value[node])
            total += path[node - len(column)]
        return 2.0 ** (-total / len(self.path) / _expected_path(TREE_DOCS))


def _expected_path(n: int) -> float:
    """Mean number of random splits that isolate one of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow(rows: np.ndarray, seed: int = 17) -> Forest:
    """Grow a forest; every tree splits its own draw of rows at random values of random columns."""
    rng, inner = np.random.default_rng(seed), 2**DEPTH - 1
    forest = Forest(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    for t in range(TREES):
        inside = {0: rows[rng.permutation(len(rows))[:TREE_DOCS]]}
        depth_reached = {0: 0}
        for node in range(inner):
            own, depth = inside.pop(node), depth_reached.pop(node)
            spread = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
            left, right, below = own, own[:0], depth
            if len(spread):
                c = rng.choice(spread)
                cut = rng.uniform(own[:, c].min(), own[:, c].max())
                cut = cut if cut > own[:, c].min() else own[:, c].max()
                forest.column[t, node], forest.value[t, node] = c, cut
                left, right, below = own[own[:, c] < cut], own[own[:, c] >= cut], depth + 1
            for child, part in ((2 * node + 1, left), (2 * node + 2, right)):
                inside[child], depth_reached[child] = part, below
        forest.path[t] = [depth_reached[inner + i] + _expected_path(len(inside[inner + i])) for i in range(inner + 1)]
    return forest


def calibrate(scored: DataFrame) -> float:
    """The score from which most bad and fewest good rows are rejected; takes ``score`` and ``quality`` (0 bad, 1 good).

    The sum of the two classes' shares judged rightly is the highest; with
    ties, or when a class is missing, fewer rows are rejected.
    """
    bins = {}
    step = F.ceil(F.col("score") * 1000)
    for r in scored.where("quality in (0, 1)").groupBy(step.alias("step"), "quality").count().collect():
        bins.setdefault(int(r.step), [0, 0])[int(r.quality)] += r["count"]
    bad, good = (sum(x[q] for x in bins.values()) for q in (0, 1))
    best, limit, bad_above, good_above = 0.0, 1.001, 0, 0
    for at in sorted(bins, reverse=True):
        bad_above, good_above = bad_above + bins[at][0], good_above + bins[at][1]
        if bad and good and (gain := bad_above / bad - good_above / good) > best + 1e-9:
            best, limit = gain, (at - 1) / 1000
    return limit


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts..., base_failed, kept, score) for every document.

    ``base_failed`` tells that a text has fewer than ``MIN_WORDS`` words or
    that over ``MAX_REPEAT_PERCENT`` percent of them lie in repeated windows.
    ``kept`` is false for those and for texts whose anomaly score passes the
    limit calibrated on ``labels`` (doc_id, quality). Null texts count as
    empty, repeated rows are judged alike, and without labels only the rules
    decide.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = statistics(docs).withColumn("base_failed", failed).checkpoint()
    sample = counted.where("not base_failed").orderBy(F.xxhash64("doc_id"), "doc_id").select("rates").limit(SAMPLE_DOCS).toArrow()
    rows = np.asarray(sample["rates"].combine_chunks().flatten()).reshape(-1, len(RATES))
    forest = docs.sparkSession.sparkContext.broadcast(grow(rows) if len(rows) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = np.asarray(batch["rates"].flatten()).reshape(-1, len(RATES))
            found = forest.value.scores(rates) if forest.value else np.zeros(len(rates))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "score"])

    fields = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS))
    scored = counted.select("doc_id", *COUNTS, "base_failed", "rates").mapInArrow(score, f"{fields}, base_failed boolean, score double").checkpoint()
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).distinct()
    limit = calibrate(scored.where("not base_failed").join(known, "doc_id"))
    kept = ~F.col("base_failed") & (F.col("score") <= limit)
    return scored.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "score")
