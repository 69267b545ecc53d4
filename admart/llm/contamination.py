"""Benchmark items inside documents.

A document is read in windows as long as an item, or as one window if it is
shorter than the item. Windows whose five-word
shingles could reach the wanted similarity get a SimHash fingerprint, and a
multi-index over the items' fingerprints finds all within ``RADIUS`` bits:
with eight blocks of eight bits, some block differs in at most an eighth of
the radius. Exact similarity of the weighted shingles then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.spans import Piece, byte_set, find_spans, hash_spans, pieces, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingle vectors at the wanted similarity differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = 24
BLOCKS = 8
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 20_000
#: Hash bits of the table that tells quickly which shingles no item has.
FILTER_BITS = 22
#: Windows fingerprinted at once.
WINDOWS_AT_ONCE = 4096
#: Pairs of a window and an item looked at at once.
PAIRS_AT_ONCE = 1 << 20

_WORD = byte_set(b"0123456789" + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def word_shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, doc): the hash of the shingle that each word starts, 0 if none does, and each word's text."""
    words = find_spans(piece, _WORD[piece.data])
    found = window_hashes(hash_spans(piece.data, words), SHINGLE_WORDS)
    hashes = np.zeros(len(words.doc), np.uint64)
    whole = words.doc[: len(found)] == words.doc[len(words.doc) - len(found) :]
    hashes[: len(found)] = np.where(whole, found, np.uint64(0))
    return hashes, words.doc


def window_fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes."""
    found = []
    for at in range(0, len(shingles), WINDOWS_AT_ONCE):
        part = np.ascontiguousarray(shingles[at : at + WINDOWS_AT_ONCE])
        votes = np.zeros((len(part), 64), np.int32)
        for column in part.T:
            votes += np.unpackbits(np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8), axis=1)
        found.append(np.packbits(2 * votes > part.shape[1], axis=1))
    return np.concatenate(found).view(np.uint64)[:, 0] if found else np.zeros(0, np.uint64)


@dataclass
class Items:
    """The items of one length in words, with their shingles and fingerprints."""

    rows: np.ndarray
    shingles: np.ndarray
    fingerprints: np.ndarray
    near: np.ndarray

    @classmethod
    def build(cls, rows: list[int], shingles: list[np.ndarray]) -> Items:
        table = np.stack(shingles)
        fingerprints = window_fingerprints(table)
        own = fingerprints.view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(own.T[:, None, :] ^ values[None, :, None]) <= RADIUS // BLOCKS
        return cls(np.array(rows), table, fingerprints, near)

    def candidates(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) positions of all pairs within the radius, found over the blocks."""
        blocks = fingerprints.view(np.uint8).reshape(-1, BLOCKS)
        meet = reduce(np.logical_or, (self.near[b][blocks[:, b]] for b in range(BLOCKS)))
        window, item = np.nonzero(meet)
        close = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item]) <= RADIUS
        return window[close], item[close]


class Index:
    """All items searched for in one pass."""

    def __init__(self, texts: list[bytes], similarity: float):
        self.similarity = similarity
        piece = Piece(0, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        hashes, doc = word_shingles(piece)
        by_length: dict[int, tuple[list, list]] = {}
        for row in np.unique(doc):
            own = hashes[doc == row]
            if len(own) >= SHINGLE_WORDS:
                rows, found = by_length.setdefault(len(own), ([], []))
                rows.append(int(row))
                found.append(own[: len(own) - SHINGLE_WORDS + 1])
        self.by_length = {n: Items.build(*x) for n, x in sorted(by_length.items())}
        self.known = np.unique(np.concatenate([x.shingles.ravel() for x in self.by_length.values()] or [np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, piece: Piece) -> list[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity) of the best window for each item that a text holds."""
        hashes, doc = word_shingles(piece)
        shared = self.maybe[hashes >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(shared)
        shared[at] = np.isin(hashes[at], self.known)
        if not shared.any():
            return []
        # Only texts with shared shingles go on.
        some = np.isin(doc, np.unique(doc[shared]))
        first_word = np.r_[0, np.flatnonzero(doc[1:] != doc[:-1]) + 1]
        word = (np.arange(len(doc)) - np.repeat(first_word, np.diff(np.r_[first_word, len(doc)])))[some]
        hashes, doc, shared = hashes[some], doc[some], shared[some]
        total = np.r_[0, np.cumsum(shared)]
        begin = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        size = np.diff(np.r_[begin, len(doc)])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}

        def compare(items: Items, start: np.ndarray, length: int) -> None:
            """Note the items that the windows of ``length`` words from ``start`` are similar to."""
            own, span = length - SHINGLE_WORDS + 1, items.shingles.shape[1]
            # Windows are taken in portions, so that their meetings with the items need no more room for a longer text.
            portion = max(1, PAIRS_AT_ONCE // len(items.rows))
            for part in (start[at : at + portion] for at in range(0, len(start), portion)):
                windows = hashes[part[:, None] + np.arange(own)]
                for w, i in zip(*items.candidates(window_fingerprints(windows)), strict=True):
                    both = (Counter(windows[w].tolist()) & Counter(items.shingles[i].tolist())).total()
                    alike = both / (own + span - both)
                    key, place = (int(doc[part[w]]), int(items.rows[i])), (alike, -int(word[part[w]]), length)
                    if alike >= self.similarity - 1e-9 and place > best.get(key, (0.0, 0, 0)):
                        best[key] = place

        for length, items in self.by_length.items():
            span = length - SHINGLE_WORDS + 1
            # Similarity s needs s / (1 + s) of the shingles of window and item together in common.
            share = self.similarity / (1 + self.similarity)
            if len(doc) >= length:
                enough = total[span : len(doc) - length + span + 1] - total[: len(doc) - length + 1] >= 2 * span * share - 1e-9
                compare(items, np.flatnonzero(enough & (doc[: len(doc) - length + 1] == doc[length - 1 :])), length)
            own = size - SHINGLE_WORDS + 1
            short = (size < length) & (own >= 1) & (own >= span * self.similarity - 1e-9)
            short &= total[begin + size] - total[begin] >= (own + span) * share - 1e-9
            for n in np.unique(size[short]):
                compare(items, begin[short & (size == n)], int(n))
        return [(d, i, -first, length, alike) for (d, i), (alike, first, length) in best.items()]


def _passes(items: DataFrame, similarity: float) -> Iterator[tuple[list[int], Broadcast[Index]]]:
    """(item ids, index) for every pass over the documents, each with at most about ``ITEMS_AT_ONCE`` items."""
    items = items.select(F.col("item_id").cast("long"), _searched(F.col("text")).alias("text")).where("text is not null")
    passes = -(-items.count() // ITEMS_AT_ONCE)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        yield part["item_id"].to_pylist(), items.sparkSession.sparkContext.broadcast(Index(part["text"].to_pylist(), similarity))


def _searched(text: Column) -> Column:
    return F.lower(text.cast("string")).cast("binary")


def contained_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): each benchmark item that a document holds, at its best place.

    Words are runs of letters and digits in any case. A document shorter than
    an item is compared with it as a whole.
    Items of fewer than five words have no shingle and are never found; null
    texts hold nothing. Repeated documents or items give repeated rows.
    """
    given = docs.select(F.col("doc_id").cast("long"), _searched(F.col("text")).alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"

    def one_pass(ids: list[int], index: Broadcast[Index]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch["text"]):
                    found = index.value.search(piece)
                    rows = [(batch["doc_id"][piece.first_row + d].as_py(), ids[i], *place) for d, i, *place in found]
                    if rows:
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.float64()])]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return given.mapInArrow(search, schema)

    found = [one_pass(*p) for p in _passes(items, similarity)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def holds_item(text: Column, index: Broadcast[Index]) -> Column:
    """Whether a text holds any item of an index; only the texts are sent to Python."""

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        for piece in pieces(texts):
            found[[piece.first_row + d for d, *_ in index.value.search(piece)]] = True
        return pa.array(found)

    return search(_searched(text))


def without_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold no benchmark item, each row judged by its own text; rows and columns as given."""
    for _, index in _passes(items, similarity):
        docs = docs.where(~holds_item(F.col("text"), index))
    return docs
