"""An order of documents in which every stretch holds the sources at their target weights.

Sources are cut into blocks of equal amounts of text. A source with weight w
is due one block every 1/w slots: its k-th block may not run before slot k/w
and must have run by slot (k+1)/w. Taking, slot by slot, the released block
with the earliest deadline meets all deadlines, so at any time each source has
had its share to within one block, however long the order is. Weights are exact
fractions, and stretches of slots are computed side by side: each finds out
which blocks wait at its start by playing a few slots before it.

Only the largest sources have blocks of their own. The smaller ones are pooled
with others that run out at about the same time, a pool weighs as much as its
sources together, and inside it documents follow each other by the deadline
that their source's weight gives them, so small sources keep their share too.

When a source runs out, the others go on with their weights scaled up; in a
pool, its neighbours there take over first. Every document is placed exactly once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators.running import total_before

#: Slots that are given out together by one task.
STRETCH = 1 << 16
#: Blocks up to which the table of slots is broadcast; it takes some 40 bytes a block.
FEW_BLOCKS = 1 << 18
#: Sources with blocks of their own; it bounds the blocks that wait at a time.
MOST_SOURCES = 64
#: The stream of all sources without a weight, and the first letter of the pools' names.
OTHERS = "*"
#: Bytes of text in a block.
BLOCK_BYTES = 1 << 16
SLICES = 1024


class Run:
    """The order of the blocks of streams that run together, from slot 0 until the first of them has no blocks left."""

    def __init__(self, weights: list[float], blocks: list[int]):
        exact = [Fraction(w) for w in weights]
        unit = math.lcm(*[w.denominator for w in exact])
        self.shares = [int(w * unit) for w in exact]
        self.total, self.blocks = sum(self.shares), blocks
        self.length = min(-(-n * self.total // a) for a, n in zip(self.shares, blocks, strict=True))

    def _released(self, slot: int) -> list[int]:
        """Blocks of each stream that may run before a slot."""
        return [min(n, -(-slot * a // self.total)) for a, n in zip(self.shares, self.blocks, strict=True)]

    def _job(self, s: int, k: int) -> tuple[int, int, int]:
        return -(-(k + 1) * self.total // self.shares[s]), s, k

    def _play(self, first: int, last: int, *queues: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Run slots on each queue of waiting blocks; gives what the first queue runs."""
        coming = [(k * self.total // self.shares[s], s, k) for s, k in enumerate(self._released(first)) if k < self.blocks[s]]
        heapq.heapify(coming)
        for slot in range(first, last):
            while coming and coming[0][0] <= slot:
                _, s, k = heapq.heappop(coming)
                for queue in queues:
                    heapq.heappush(queue, self._job(s, k))
                if k + 1 < self.blocks[s]:
                    heapq.heappush(coming, ((k + 1) * self.total // self.shares[s], s, k + 1))
            ran = [heapq.heappop(queue) for queue in queues]
            yield ran[0]

    def waiting(self, slot: int) -> list[tuple[int, int, int]]:
        """The released blocks that have not run before a slot.

        At an earlier slot it is known how many blocks wait and which ones
        may. Playing from there with the earliest and with the latest deadlines
        encloses every case between, so once both leave the same blocks, these
        are the right ones. Slot 0, where nothing waits, ends the search.
        """
        back = 64
        while True:
            first = max(0, slot - back)
            may = sorted(self._job(s, first * a // self.total) for s, a in enumerate(self.shares) if first * a % self.total)
            n = sum(self._released(first)) - first
            early, late = may[:n], may[len(may) - n :]
            for _ in self._play(first, slot, early, late):
                pass
            if sorted(early) == sorted(late):
                return early
            back *= 4

    def order(self, first: int, last: int) -> Iterator[tuple[int, int]]:
        """(stream, block) for each slot of a stretch."""
        return ((s, k) for _, s, k in self._play(first, last, self.waiting(first)))

    def counts(self) -> list[int]:
        """Blocks of each stream that have run at the end."""
        left = Counter(s for _, s, _ in self.waiting(self.length))
        return [n - left[s] for s, n in enumerate(self._released(self.length))]


def phases(weights: dict[str, float], blocks: dict[str, int]) -> list[tuple[int, list[str], list[int], Run]]:
    """(first slot, streams, blocks they have behind them, run) for each stretch between streams running out."""
    left = {s: n for s, n in sorted(blocks.items()) if n > 0}
    slot, found = 0, []
    while left:
        run = Run([weights[s] for s in left], list(left.values()))
        found.append((slot, list(left), [blocks[s] - n for s, n in left.items()], run))
        slot += run.length
        left = {s: n - ran for (s, n), ran in zip(left.items(), run.counts(), strict=True) if n > ran}
    return found


def slots(spark: SparkSession, found: list[tuple[int, list[str], list[int], Run]]) -> DataFrame:
    """(stream, block, slot) for every block, computed in stretches."""

    def give_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in (i for batch in batches for i in batch.column(0).to_pylist()):
            for start, streams, done, run in found:
                a, b = max(first, start), min(first + STRETCH, start + run.length)
                if a < b:
                    order = list(run.order(a - start, b - start))
                    columns = [[streams[s] for s, _ in order], [done[s] + k for s, k in order], range(a, b)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()], strict=True)], ["stream", "block", "slot"])

    total = found[-1][0] + found[-1][3].length if found else 0
    return spark.range(0, total, STRETCH).mapInArrow(give_out, "stream string, block long, slot long")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for the end of the document; 1 for null."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + 1


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight): the amount of text to the power ``exponent``, which lifts small sources; null is ``OTHERS``."""
    source = F.coalesce(F.col("source").cast("string"), F.lit(OTHERS)).alias("source")
    return docs.groupBy(source).agg(F.pow(F.sum(text_bytes(F.col("text"))), F.lit(exponent)).alias("weight")).checkpoint()


def _in_pools(rows: DataFrame, pooled: DataFrame) -> DataFrame:
    """Add ``stream`` and ``_order`` to rows of small sources, by the time at which the source's weight makes them due."""
    placed = total_before(rows.join(pooled, "_source", "left"), ["_source"], "_slice", ["_mark", "doc_id", "_size"], F.col("_size"), "_before")
    due = (F.col("_before") + F.col("_size") / 2) / F.col("weight") / F.pow(F.lit(2.0), F.col("pool") + 1)
    order = F.coalesce((F.least(due, F.lit(1.0)) * (2.0**63 - 1024)).cast("long"), "_mark")
    return placed.select(*rows.columns, F.coalesce("stream", F.lit(OTHERS)).alias("stream"), order.alias("_order"))


def schedule(docs: DataFrame, weights: dict[str, float] | DataFrame, block_bytes: int = BLOCK_BYTES, size: Column | None = None) -> DataFrame:
    """Add ``stream``, ``block``, ``slot`` and ``start``; sorted by slot and start, documents follow the weights.

    ``weights`` maps values of ``source`` to positive numbers, or is a table
    (source, weight) of any length; all other sources and null form the stream
    ``OTHERS``, with the smallest weight if it is not given. The
    ``MOST_SOURCES`` largest sources are streams, the rest lie in pools.
    Within a source documents come in an order set by a hash of their id;
    ``start`` is the stream's text before the document and ``block`` the block
    that this falls in. ``size`` gives a document's amount of text if it is
    not that of ``text``. Repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    if isinstance(weights, dict):
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    least, others = weights.agg(F.min("weight"), F.max(F.when(F.col("source") == OTHERS, F.col("weight")))).first()
    if least is not None and least <= 0:
        raise ValueError("give sources positive weights")
    mark = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    slice_of = lambda order: F.floor(order / (2**63 // SLICES)).cast("int")
    rows = docs.select(
        "*", F.coalesce(F.col("source").cast("string"), F.lit(OTHERS)).alias("_source"),
        (text_bytes(F.col("text")) if size is None else size).alias("_size"), mark.alias("_mark"), slice_of(mark).alias("_slice"),
    )
    known = weights.select(F.col("source").alias("_source"), "weight")
    by_source = rows.groupBy("_source").agg(F.sum("_size").alias("n")).join(known, "_source", "left").checkpoint()
    listed = by_source.where((F.col("_source") != OTHERS) & F.col("weight").isNotNull())
    largest = {r["_source"]: r for r in listed.orderBy(F.desc("n"), "_source").limit(MOST_SOURCES).collect()}
    source = F.col("_source")
    # Sources whose text lasts about as long at their weight share a pool.
    pooled = listed.where(~source.isin(list(largest))).withColumn("pool", F.floor(F.log2(F.col("n") / F.col("weight"))))
    pooled = pooled.select("_source", "weight", "pool", F.concat(F.lit(OTHERS), "pool").alias("stream"))
    pools = pooled.join(by_source.select("_source", "n"), "_source").groupBy("stream").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).collect()
    rest = by_source.where((source == OTHERS) | F.col("weight").isNull()).agg(F.sum("n")).first()[0]
    sizes = {s: r.n for s, r in largest.items()} | {r.stream: r.n for r in pools} | ({OTHERS: rest} if rest else {})
    weights = {s: r.weight for s, r in largest.items()} | {r.stream: r.weight for r in pools} | {OTHERS: others or least or 1.0}
    alone = source.isin([*largest, OTHERS]) if pools else F.lit(True)
    own = rows.where(alone).select("*", F.when(source.isin(list(largest)), source).otherwise(OTHERS).alias("stream"), F.col("_mark").alias("_order"))
    rows = own.union(_in_pools(rows.where(~alone), pooled)) if pools else own
    rows = rows.withColumn("_slice", slice_of(F.col("_order")))
    blocks = {s: -(-n // block_bytes) for s, n in sizes.items()}
    table = slots(spark, phases(weights, blocks))
    if sum(blocks.values()) <= FEW_BLOCKS:
        table = F.broadcast(table)
    placed = total_before(rows, ["stream"], "_slice", ["_order", "_mark", "doc_id", "_size"], F.col("_size"), "start")
    placed = placed.withColumn("block", F.floor(F.col("start") / block_bytes))
    return placed.join(table, ["stream", "block"]).select(*docs.columns, "stream", "block", "slot", "start")


def mixed(docs: DataFrame, weights: dict[str, float] | DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with their columns, sorted so that files written from them follow the mix from first to last."""
    columns = [F.col(c) for c in docs.columns]
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", text_bytes(F.col("text")).alias("_bytes"))
    placed = schedule(rows, tempered_weights(docs) if weights is None else weights, block_bytes, F.col("_bytes"))
    order = ["slot", "start", "stream"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("_row.*").select(*columns)
