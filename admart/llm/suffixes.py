"""Suffix arrays by induced sorting, with numpy working through whole buckets at a time."""

from __future__ import annotations

import numpy as np

from admart.llm.spans import Spans, hash_spans

#: Symbols below the bytes: the end of everything and the end of a text.
END, BREAK, FIRST_BYTE = 0, 1, 2
SYMBOLS = FIRST_BYTE + 256


def _spread(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their symbols, keeping their order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    ordered, found = symbols[order], found[order]
    cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    for part, symbol in zip(np.split(found, cuts), ordered[np.r_[0, cuts]] if len(ordered) else [], strict=False):
        buckets[symbol].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost-smaller ones among them.

    ``smaller`` tells which suffixes are smaller than their successor. A
    bucket's suffixes lead to those one position before them, first the larger
    ones in rising order, then the smaller ones in falling order.
    """

    def run(own: np.ndarray, symbol: int, kind: bool, waiting: list[list[np.ndarray]]) -> list[np.ndarray]:
        """Visit positions; predecessors of ``kind`` in the same bucket are visited next, others wait in theirs."""
        visited = []
        while len(own):
            visited.append(own)
            before = own[own > 0] - 1
            before = before[smaller[before] == kind]
            same = text[before] == symbol
            _spread(before[~same], text, waiting)
            own = before[same]
        return visited

    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    seeded: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    _spread(seeds, text, seeded)
    waiting: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    larger = []
    for symbol in range(SYMBOLS):
        larger.append(join(run(join(waiting[symbol]), symbol, False, waiting)))
        run(join(seeded[symbol]), symbol, False, waiting)
    waiting = [[] for _ in range(SYMBOLS)]
    waiting[END].append(np.array([len(text) - 1]))  # no suffix leads to the last one
    falling = []
    for symbol in reversed(range(SYMBOLS)):
        falling += run(join(waiting[symbol]), symbol, True, waiting)
        falling.append(larger[symbol][::-1])
        run(larger[symbol][::-1], symbol, True, waiting)
    return np.concatenate(falling)[::-1]


def suffix_array(text: np.ndarray, reach: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``reach`` symbols at least.

    ``text`` holds symbols below ``SYMBOLS`` and ends with its only ``END``.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    step = np.sign(np.diff(text.astype(np.int16)))
    later = np.where(step != 0, np.arange(n - 1), n - 1)
    later = np.minimum.accumulate(later[::-1])[::-1]
    smaller = np.r_[np.r_[step, -1][later] > 0, True]
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(left) < 2:
        return _induce(text, smaller, left)
    # Sort the leftmost-smaller substrings by inducing from any order, and name equal ones alike.
    is_left = np.zeros(n, bool)
    is_left[left] = True
    order = _induce(text, smaller, left)
    order = order[is_left[order]]
    ends = np.r_[left[1:] + 1, n]
    hashes = np.zeros(n, np.uint64)
    hashes[left] = _hashes(text, left, ends)
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(np.r_[0, hashes[order[1:]] != hashes[order[:-1]]])
    names = names[left]
    # Name runs of two, four ... substrings until all names differ or reach far enough; each has two symbols of its own at least.
    width = 1
    while names.max() + 1 < len(names) and 2 * width <= reach:
        following = np.r_[names[width:] + 1, np.zeros(min(width, len(names)), np.int64)][: len(names)]
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        width *= 2
    return _induce(text, smaller, left[np.argsort(names, kind="stable")])


def _hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of parts of a text of symbols; the two symbols that are no bytes are told apart by their count."""
    data = np.where(text >= FIRST_BYTE, text - FIRST_BYTE, 0).astype(np.uint8)
    marks = np.r_[0, np.cumsum((text < FIRST_BYTE) * np.arange(1, len(text) + 1))].astype(np.uint64)
    return hash_spans(data, Spans(start, end, start)) + (marks[end] - marks[start]) * np.uint64(0x9E3779B97F4A7C15)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its substrings of ``length`` bytes also start somewhere else in the texts.

    Every substring is compared with the one before it in the suffix array,
    and the common prefix is noted at its place in the text.
    """
    raw = np.frombuffer(b"\0".join([*texts, b"\0" * length]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    text = raw.astype(np.int16) + FIRST_BYTE
    text[ends] = BREAK
    text = np.r_[text[: ends[-1] + 1], np.int16(END)]
    starts = np.zeros(len(text), bool)
    for end, t in zip(ends, texts, strict=True):
        starts[end - len(t) : max(end - len(t), end - length + 1)] = True
    order = suffix_array(text, length)
    order = order[starts[order]]
    windows = np.ndarray((len(raw) - length + 1,), f"V{length}", raw, 0, (1,))
    again = np.zeros(len(text), bool)
    for at in range(0, len(order) - 1, 1 << 14):
        one, two = order[at : at + (1 << 14)], order[at + 1 : at + 1 + (1 << 14)]
        same = windows[one[: len(two)]] == windows[two]
        again[one[: len(two)][same]] = True
        again[two[same]] = True
    return [again[end - len(t) : max(end - len(t), end - length + 1)] for end, t in zip(ends, texts, strict=True)]
