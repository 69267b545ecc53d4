"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each bit is the majority vote of that
bit over the hashes of the document's word shingles, so similar texts get
fingerprints that differ in few bits. Fingerprints within ``max_distance``
bits are linked and connected documents form a group.

Links are found by pigeonhole: fingerprints are cut into ``max_distance + 3``
blocks, and two that differ in at most ``max_distance`` bits agree on at
least three whole blocks, so comparing those that share three blocks finds
every link. Equal fingerprints are merged first. Where more than
``CROWD`` distinct fingerprints share blocks, they are not compared pair by
pair: every fingerprint names all values within half the distance, and two
fingerprints link exactly when they name a common value, so each named value
yields a star instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.functions.rows import row_digest
from admart.operators.components import connected_components

BITS = 64
HASH_SEED = 42
#: Distinct fingerprints that may share blocks and still be compared with each other.
CROWD = 256
#: Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
VOTES = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: lower-cased A-Z, words between ASCII white space, shingles counted with repeats.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    span = min(shingle_words, len(words))
    shingles = map(slice, (end - size)[: len(words) - span + 1].tolist(), end[span - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, shingles), repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), VOTES):
        bits = np.unpackbits(hashes[at : at + VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, row: Column | None = None) -> DataFrame:
    """(doc_id, row, fp): each document's fingerprint as a signed 64-bit integer, and the given text that names its row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(found.view(np.int64))], ["doc_id", "row", "fp"])

    named = (F.lit(None) if row is None else row).cast("string").alias("row")
    given = docs.select(F.col("doc_id").cast("long"), named, F.col("text").cast("string").cast("binary").alias("text"))
    return given.mapInArrow(rows, "doc_id long, row string, fp long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _block_masks(max_distance: int) -> list[int]:
    """For every three of the blocks, the bits they cover."""
    n = max_distance + 3
    edges = [round(BITS * i / n) for i in range(n + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, 3)]


def _within(radius: int) -> list[int]:
    """All bit patterns with at most ``radius`` bits set."""
    return [_signed(sum(1 << b for b in chosen)) for r in range(radius + 1) for chosen in combinations(range(BITS), r)]


def _crowd_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints of crowded blocks, without pairing them.

    A value within half the distance of one fingerprint and within the rest
    of the distance of another proves their link, and every link has such a
    value; all fingerprints that name it are linked to the smallest that does
    so from the nearer side.
    """

    def naming(radius: int) -> DataFrame:
        flips = F.array(*[F.lit(m).cast("long") for m in _within(radius)])
        return fps.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))

    centres = naming(max_distance // 2).groupBy("value").agg(F.min("fp").alias("b"))
    return naming(max_distance - max_distance // 2).join(centres, "value").select(F.col("fp").alias("a"), "b").where("a != b")


def links(distinct_fps: DataFrame, max_distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """(a, b) pairs that connect all fingerprints within ``max_distance`` bits of each other.

    Takes one row per distinct ``fp``. Pairs may repeat; in crowded blocks a
    link may run over a third value instead of naming both ends, so the pairs
    are for finding groups, not for counting links.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(max_distance)])
    keyed = distinct_fps.select("fp", F.posexplode(masks).alias("blocks", "mask")).select(
        "fp", "blocks", F.col("fp").bitwiseAND(F.col("mask")).alias("shared")
    )
    sizes = keyed.groupBy("blocks", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = keyed.join(sizes, ["blocks", "shared"]).checkpoint()
    few = meeting.where(F.col("n") <= crowd)
    left, right = few.select("blocks", "shared", F.col("fp").alias("a")), few.select("blocks", "shared", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = left.join(right, ["blocks", "shared"]).where((F.col("a") < F.col("b")) & near).select("a", "b")
    crowded = meeting.where(F.col("n") > crowd).select("fp").distinct()
    if crowded.isEmpty():
        return pairs
    return pairs.union(_crowd_links(crowded, max_distance))


def _firsts(prints: DataFrame, rank: Column, max_distance: int) -> DataFrame:
    """(fp, first): for every fingerprint the least ``rank`` in its group."""
    distinct_fps = prints.groupBy("fp").agg(F.min(rank).alias("own_first")).checkpoint()
    groups = connected_components(links(distinct_fps.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    placed = distinct_fps.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = placed.groupBy("component").agg(F.min("own_first").alias("first"))
    return placed.join(named, "component").select("fp", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group of near duplicates.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the
    smallest ``doc_id`` reachable over links, a lone document's own id. Every
    input row gives one row: repeated rows repeat, null or wordless texts
    share fingerprint 0 and are linked like any others, a null ``doc_id`` is
    kept but never names a group that holds another id. Other columns are
    ignored and an empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    return prints.join(_firsts(prints, F.col("doc_id"), max_distance), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def keep_first(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns: that with the smallest ``doc_id``.

    Rows are told apart by all their values, so different texts under one
    ``doc_id`` are judged each for itself, and of equal rows one is kept. A row
    without a ``doc_id`` is kept only if no row of its group has one.
    """
    keyed = docs.withColumn("_row", row_digest(docs.columns))
    prints = fingerprints(keyed, shingle_words, F.col("_row")).checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    marked = prints.join(_firsts(prints, rank, max_distance), "fp").groupBy(F.col("row").alias("_row")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("row") == F.col("first.row")).alias("kept")
    )
    marked = marked.where("n > 1 or not kept").checkpoint()
    once = keyed.join(marked, "_row", "left_anti")
    repeated = marked.where("kept")
    if not repeated.isEmpty():
        once = once.union(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return once.select(*docs.columns)
