"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor, its smallest hashed gram, so
equal strings have equal anchors wherever they stand. Neighbouring strings
mostly share theirs and form a stretch. Only stretches whose anchor occurs
again can hold repeats. Of those, equal stretches are repeats as a whole;
different stretches around one anchor are cut out of their texts, brought
together by anchor and searched with a suffix array per shard. An anchor in
the midst of more than ``CROWD`` different stretches is not gathered in a
shard: its strings are counted by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.spans import BYTE_VALUE, Piece, mix, pieces, powers
from admart.llm.suffixes import repeated_starts

LENGTH = 200
#: Bytes of the grams that anchors are chosen from; a power of two.
GRAM = 32
#: Different stretches around one anchor that one shard may hold.
CROWD = 2000
#: Bytes of stretches sorted at once; all of an anchor stay together.
SHARD_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

STRETCH = "doc long, text_hash long, first long, last long"


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on, built by doubling."""
    found, width, factor = BYTE_VALUE[data], 1, _BASE
    while width < gram:
        found = found[:-width] * factor + found[width:]
        width, factor = 2 * width, factor * factor
    return mix(found)


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` hashes from each position on; the last one of equals."""
    low, at, span = hashes, np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        right = low[step:] <= low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        span += step
    return at


def string_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of parts of a buffer, from sums over the whole of it."""
    total = np.r_[np.uint64(0), np.cumsum(BYTE_VALUE[data] * powers(_BASE, len(data)), dtype=np.uint64)]
    return mix((total[end] - total[start]) * powers(_INVERSE, len(data) + 1)[start])


def stretches(piece: Piece, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, stretch, text, first, last): the strings of each text in stretches with one anchor."""
    n, none = len(piece.data), np.zeros(0, np.int64)
    if n < length:
        return (none,) * 5
    hashes = gram_hashes(piece.data)
    at = anchors(hashes, length - GRAM + 1)
    text = np.repeat(np.arange(len(piece.bounds) - 1), np.diff(piece.bounds))
    whole = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])
    if not len(whole):
        return (none,) * 5
    new = np.r_[True, (np.diff(whole) > 1) | (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])]
    first = whole[new]
    last = whole[np.r_[np.flatnonzero(new)[1:], len(whole)] - 1]
    own = string_hashes(piece.data, first, last + length) ^ mix(((at[first] - first) << 32 | (last - first)).astype(np.uint64))
    begin = piece.bounds[text[first]]
    return hashes[at[first]].view(np.int64), own.view(np.int64), text[first], first - begin, last - begin


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, stretch, doc, text_hash, first, last) for all texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                anchor, stretch, text, first, last = stretches(piece, length)
                row = pa.array(text + piece.first_row)
                columns = [pa.array(anchor), pa.array(stretch), batch["doc"].take(row), batch["text_hash"].take(row), pa.array(first), pa.array(last)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "doc", "text_hash", "first", "last"])

    return texts.mapInArrow(rows, f"anchor long, stretch long, {STRETCH}")


def cut_out(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """(anchor, crowded, doc, text_hash, first, last, bytes): the chosen stretches with their bytes."""
    part = F.struct("anchor", "crowded", "first", "last")
    wanted = chosen.groupBy("doc", "text_hash").agg(F.collect_list(part).alias("parts"))
    found = texts.join(wanted, ["doc", "text_hash"]).select("doc", "text_hash", "text", F.explode("parts").alias("p"))
    size = (F.col("p.last") - F.col("p.first") + length).cast("int")
    return found.select("p.anchor", "p.crowded", "doc", "text_hash", "p.first", "p.last", F.substring("text", (F.col("p.first") + 1).cast("int"), size).alias("bytes"))


def sort_shards(parts: DataFrame, length: int) -> DataFrame:
    """Stretches of strings that start in two places, from a suffix array over each shard's stretches."""

    def search(tables: list[dict]) -> pa.RecordBatch:
        rows = []
        for row, again in zip(tables, repeated_starts([r["bytes"] for r in tables], length), strict=True):
            edges = np.flatnonzero(np.diff(np.r_[False, again, False])).reshape(-1, 2)
            rows += [(row["doc"], row["text_hash"], row["first"] + int(a), row["first"] + int(b) - 1) for a, b in edges]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
        return pa.RecordBatch.from_arrays(columns, ["doc", "text_hash", "first", "last"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and row["anchor"] != anchor:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size, anchor = size + len(row["bytes"]), row["anchor"]
        if held:
            yield search(held)

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shards, STRETCH)


def count_strings(parts: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors, by counting the hashes of single strings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["bytes"]):
                n = np.maximum(np.diff(piece.bounds) - length + 1, 0)
                within = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(piece.bounds[:-1], n) + within
                row = pa.array(np.repeat(np.arange(len(n)), n) + piece.first_row)
                place = pa.array(within + batch["first"].take(row).to_numpy())
                hashes = pa.array(string_hashes(piece.data, start, start + length).view(np.int64))
                yield pa.RecordBatch.from_arrays([hashes, batch["doc"].take(row), batch["text_hash"].take(row), place], ["string", "doc", "text_hash", "first"])

    found = parts.select("doc", "text_hash", "first", "bytes").mapInArrow(strings, "string long, doc long, text_hash long, first long")
    again = found.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return found.join(again, "string").select("doc", "text_hash", "first", F.col("first").alias("last"))


def repeated_stretches(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(doc, text_hash, first, last): starts of all strings that also start elsewhere, in ranges."""
    found = find_stretches(texts, length)
    common = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = found.join(common, "anchor").checkpoint()
    one = F.min(F.struct("doc", "text_hash", "first", "last")).alias("one")
    different = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), one).checkpoint()
    whole = found.join(different.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("doc", "text_hash", "first", "last")
    mixed = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    chosen = different.join(mixed, "anchor").select("anchor", (F.col("kinds") > crowd).alias("crowded"), "one.*")
    parts = cut_out(texts, chosen, length).checkpoint()
    return whole.union(sort_shards(parts.where("not crowded"), length)).union(count_strings(parts.where("crowded"), length))


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without the bytes of any repeated string.

    A string of ``length`` bytes that starts in two places, in one document or
    two, is removed in both; ``n_spans`` counts the maximal removed runs and
    ``kept`` holds the other bytes. Null texts are empty; copies of a row are
    repeats of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    ranges = repeated_stretches(texts.drop("doc_id"), length, crowd)
    ranges = ranges.groupBy("doc", "text_hash").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, first, last in zip(batch["text"].to_pylist(), batch["first"], batch["last"], strict=True):
                if not first.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, first.values.to_numpy(), 1)
                np.add.at(edge, last.values.to_numpy() + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [batch["doc_id"], *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(ranges, ["doc", "text_hash"], "left").select("doc_id", "text", "first", "last")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
