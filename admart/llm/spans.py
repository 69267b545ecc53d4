"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

The texts of an Arrow batch lie one after another in a single buffer. The
helpers here find the words in it, hash them and sum over documents without a
Python step per word. Equal spans have equal 64-bit hashes; different spans
share one with a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone. Working memory is about 60 times this.
PIECE_BYTES = 1 << 19

_rng = np.random.default_rng(11)
BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Piece(NamedTuple):
    """Consecutive texts: their rows in the batch, bytes, and the bounds of each text in the bytes."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Parts of a piece's texts: first byte, byte after the last, and the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def pieces(texts: pa.Array, most_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a column of binary texts into pieces of whole texts; null counts as empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield Piece(row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        row = last


def byte_set(members: bytes) -> np.ndarray:
    """A table telling for each byte value whether it is among ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def find_spans(piece: Piece, inside: np.ndarray) -> Spans:
    """Longest runs of bytes for which ``inside`` (one flag per byte) holds, never across texts."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[piece.bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    start = np.flatnonzero(starts)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(piece.bounds, start, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them keep their differences."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(0, n - 1), base)])


def hash_spans(data: np.ndarray, spans: Spans, translate: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each non-empty span's bytes, after mapping them through ``translate``."""
    size = spans.end - spans.start
    if not len(size):
        return np.zeros(0, np.uint64)
    first = np.cumsum(size) - size
    within = np.arange(int(size.sum())) - np.repeat(first, size)
    values = BYTE_VALUE if translate is None else BYTE_VALUE[translate]
    terms = values[data[np.repeat(spans.start, size) + within]]
    terms *= powers(_STEP, int(size.max()))[within]
    return mix(np.add.reduceat(terms, first) + size.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(_STEP, width)):
        total += hashes[i : i + n] * factor
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether another one equals it."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(keys, twice)


def per_doc(piece: Piece, flags: np.ndarray) -> np.ndarray:
    """How many of the flags, one per byte, are set in each text."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][piece.bounds])
