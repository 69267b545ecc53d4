"""Nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of
a few centroids, so a vector lies in one cell of a grid of centroid pairs. A
query visits cells in the order of their centroids' summed nearness, taken
from a heap over the grid's sorted rows, until they hold a set share of all
vectors; the vectors found there are ranked by their exact inner product with
the query. How large a share gives the wanted recall is measured when the
index is fitted.

Cells are dealt into packs of bounded size. A pack's vectors and the queries
that visit it meet in one task, the vectors first, and queries stream past
them; nothing is kept per query but its best few.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.vectors import common_length, finite_vectors

#: Vectors, at most, from which centroids and the share of vectors to visit are learned; every vector is indexed.
SAMPLE = 20_000
#: Centroids of each half, at most.
MOST_CENTROIDS = 256
#: Sampled vectors used as trial queries, and the share of their neighbours that visited cells must hold.
TRIALS, TARGET_RECALL = 256, 0.95
#: Vectors in a pack, but for the last cell in it.
PACK = 8192
#: Queries compared with a pack at once.
QUERIES_AT_ONCE = 64


@dataclass
class MultiIndex:
    """Centroids of both halves, the share of all vectors that a query visits, and how many vectors each cell holds."""

    length: int
    centroids: list[np.ndarray]
    share: float
    counts: np.ndarray | None = None

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.length // 2], vectors[:, self.length // 2 :]]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cell: the number of its first half's centroid times their count, plus that of the second."""
        first, second = (nearest(h, c) for h, c in zip(self.halves(vectors), self.centroids))
        return first * len(self.centroids[1]) + second

    def visited(self, query: np.ndarray, least: float) -> list[int]:
        """The cells that together hold ``least`` vectors or more, by falling summed inner product of query and centroids."""
        first, second = (h[0] @ c.T for h, c in zip(self.halves(query[None]), self.centroids))
        order = np.argsort(-second, kind="stable").tolist()
        far, width = (-second[order]).tolist(), len(order)
        heap = [(far[0] - s, i, 0) for i, s in enumerate(first.tolist())]
        heapq.heapify(heap)
        start, counts, found, held = (-first).tolist(), self.counts.tolist(), [], 0
        while heap and held < least:
            _, i, at = heap[0]
            cell = i * width + order[at]
            if counts[cell]:
                found.append(cell)
                held += counts[cell]
            if at + 1 < width:
                heapq.heapreplace(heap, (start[i] + far[at + 1], i, at + 1))
            else:
                heapq.heappop(heap)
        return found


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The closest centroid of each point."""
    return (points @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(axis=1)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``k`` groups by Lloyd's method, from evenly spread points."""
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centroids)
        order, size = np.argsort(own, kind="stable"), np.bincount(own, minlength=k)
        some = np.flatnonzero(size)
        starts = (np.cumsum(size) - size)[some]
        centroids[some] = np.add.reduceat(points[order], starts) / size[some, None]
    return centroids


def share_to_visit(index: MultiIndex, sample: np.ndarray, neighbours: int) -> float:
    """The share of vectors that queries must visit to meet ``TARGET_RECALL`` of their nearest neighbours in the sample."""
    cells = index.cells(sample)
    counts = np.bincount(cells, minlength=len(index.centroids[0]) * len(index.centroids[1]))
    queries = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
    shares = []
    for q in queries:
        product = sample @ sample[q]
        product[q] = -np.inf
        near = np.argsort(-product)[: min(neighbours, len(sample) - 1)]
        first, second = (h[0] @ c.T for h, c in zip(index.halves(sample[q][None]), index.centroids))
        order = np.argsort(-(first[:, None] + second).ravel(), kind="stable")
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(counts[order])
        shares.append(before[cells[near]] / len(sample))
    return float(np.quantile(np.concatenate(shares), TARGET_RECALL)) if len(sample) > 1 else 1.0


def distinct_vectors(vectors: DataFrame, key: str, column: str, neighbours: int) -> DataFrame:
    """(ids, vector): each different vector with the smallest ids that have it, one more than a query can ask for.

    The ids that no query can reach are dropped before rows are shuffled, so
    a vector that many rows share is no more work than any other.
    """
    order = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector")).where("id is not null and vector is not null")
    return named.withColumn("_n", order).where(F.col("_n") <= neighbours + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def fit(distinct: DataFrame, length: int, neighbours: int) -> MultiIndex | None:
    """Learn centroids from at most about ``SAMPLE`` of the distinct vectors, chosen by a hash; None without usable vectors."""
    draw = F.shiftrightunsigned(F.xxhash64("vector"), 24)
    n = distinct.count()
    share = min(1.0, SAMPLE / max(n, 1))
    chosen = distinct.where(draw < int(share * 2**40)).select("vector", draw.alias("draw")).orderBy("draw", "vector").toArrow()
    _, sample = finite_vectors(chosen["vector"].combine_chunks(), length)
    sample = sample[(sample != 0).any(axis=1)]
    if not len(sample):
        return None
    k = min(MOST_CENTROIDS, len(sample), max(1, 2 ** round(np.log2(np.sqrt(n) / 4))))
    index = MultiIndex(length, [], 1.0)
    index.centroids = [cluster(h, k) for h in index.halves(sample)]
    index.share = share_to_visit(index, sample, neighbours)
    return index


def _assign(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """(ids, vector, cell) of every usable distinct vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = finite_vectors(batch["vector"], index.length)
            some = (vectors != 0).any(axis=1)
            taken = batch.take(pa.array(at[some]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(index.cells(vectors[some]))], ["ids", "vector", "cell"])

    schema = distinct.select("ids", "vector").schema.add("cell", "long")
    return distinct.select("ids", "vector").mapInArrow(rows, schema)


def _best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of at least the ``most`` highest scores of each row, ties with the last included."""
    least = np.full((len(scores), 1), -np.inf)
    if scores.shape[1] > most:
        least = np.partition(scores, -most, axis=1)[:, -most, None]
        least = np.where(np.isfinite(least), least - 1e-12 * np.maximum(1, np.abs(least)), least)
    return np.nonzero((scores >= least) & (scores > -np.inf))


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``neighbours`` vectors nearest to each query among those in the cells it visits.

    Nearness is the inner product in double precision; ties go to the smaller
    id, and a row is never its own neighbour. Vectors that are null, zero, of
    another than the most common length, or that hold null or non-finite
    components take no part, nor do rows without an id. Repeated rows count
    once; an id with several vectors is found by each of them and gets a list
    for each. Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    length = common_length(vectors, column)
    distinct = distinct_vectors(vectors, key, column, neighbours).checkpoint()
    index = fit(distinct, length, neighbours) if length else None
    if index is None:
        return spark.createDataFrame([], schema)
    entries = _assign(distinct, index).checkpoint()
    width = len(index.centroids[0]) * len(index.centroids[1])
    index.counts = np.zeros(width, np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most the square of MOST_CENTROIDS
        index.counts[cell] = n
    total = int(index.counts.sum())
    ends = np.cumsum(index.counts)
    # Neighbouring cells share a pack; a cell that is larger than a pack is dealt over several.
    first_pack, last_pack = (ends - index.counts) // PACK, np.maximum(ends - 1, 0) // PACK
    shared = spark.sparkContext.broadcast((index, first_pack, last_pack))
    least = max(index.share * total, neighbours + 1)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each pack that a query visits, with its cells there."""
        own, first, last = shared.value
        for batch in batches:
            rows, found = finite_vectors(batch["vector"], own.length)
            out: list[tuple] = []
            for row, query in zip(rows.tolist(), found):
                cells = np.sort(np.array(own.visited(query, least) if query.any() else [], np.int32))
                packs = {int(p) for a, b in np.unique(np.c_[first[cells], last[cells]], axis=0) for p in range(a, b + 1)}
                for pack in sorted(packs):
                    here = cells[(first[cells] <= pack) & (last[cells] >= pack)]
                    out.append((pack, row, here.tobytes()))
            taken = batch.take(pa.array([o[1] for o in out], pa.int64()))
            columns = [pa.array([o[0] for o in out], pa.int64()), taken["id"], taken["vector"], pa.array([o[2] for o in out], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["pack", "id", "vector", "cells"])

    # Queries are few bytes and much work, so they are dealt over all tasks rather than by their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector")).where("id is not null")
    asked = asked.repartition(tasks, "id", "vector").distinct()
    vector_type = dict(distinct.dtypes)["vector"]
    visiting = asked.mapInArrow(visits, f"pack long, id long, vector {vector_type}, cells binary")
    both = _in_packs(entries, shared).unionByName(visiting.withColumn("query", F.xxhash64("vector")), allowMissingColumns=True)
    # Null ids sort first, so a pack's vectors come before the queries.
    met = both.repartition(int(last_pack.max()) + 1, "pack").sortWithinPartitions("pack", F.col("id").asc_nulls_first(), "cell")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, entries_here, ready = None, [], None
        for batch in batches:
            numbers = batch["pack"].to_numpy()
            is_query = np.asarray(batch["id"].is_valid())
            edges = np.flatnonzero(np.r_[True, (numbers[1:] != numbers[:-1]) | (is_query[1:] != is_query[:-1]), True])
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = batch.slice(a, b - a)
                if numbers[a] != pack:
                    pack, entries_here, ready = numbers[a], [], None
                if not is_query[a]:
                    entries_here.append(part)
                    continue
                if ready is None:
                    ready = _Pack(entries_here, length)
                for at in range(0, b - a, QUERIES_AT_ONCE):
                    yield ready.nearest(part.slice(at, QUERIES_AT_ONCE), neighbours)

    found = met.mapInArrow(rank, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return best.select("query_id", "rank", "vec_id", "score")


def _in_packs(entries: DataFrame, shared) -> DataFrame:
    """Add ``pack``; a cell in several packs deals its vectors by a hash of their smallest id."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first, last = shared.value
        for batch in batches:
            cells, draw = batch["cell"].to_numpy(), batch["draw"].to_numpy()
            packs = first[cells] + draw % (last[cells] - first[cells] + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packs)], [*batch.schema.names[:-1], "pack"])

    drawn = entries.withColumn("draw", F.shiftrightunsigned(F.xxhash64("ids"), 1))
    return drawn.mapInArrow(rows, entries.schema.add("pack", "long"))


class _Pack:
    """The vectors of one pack, sorted by cell."""

    def __init__(self, parts: list[pa.RecordBatch], length: int):
        entries = pa.Table.from_batches(parts).combine_chunks()
        self.length, self.ids = length, entries["ids"].to_pylist()
        self.vectors = finite_vectors(entries["vector"].combine_chunks(), length)[1]
        self.cells, self.starts = np.unique(entries["cell"].to_numpy(), return_index=True)
        self.sizes = np.diff(np.r_[self.starts, len(self.vectors)])

    def nearest(self, queries: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
        """The best vectors for each query among the cells it visits, with exact scores.

        Products are computed for all cells that any of the queries visits at once.
        """
        asked = finite_vectors(queries["vector"], self.length)[1]
        visits = np.zeros((len(asked), len(self.cells)), bool)
        for row, cells in enumerate(queries["cells"].to_pylist()):
            visits[row] = np.isin(self.cells, np.frombuffer(cells, np.int32), assume_unique=True)
        some = visits.any(axis=0)
        entries = np.flatnonzero(np.repeat(some, self.sizes))
        scores = asked @ self.vectors[entries].T
        scores[~np.repeat(visits[:, some], self.sizes[some], axis=1)] = -np.inf
        row, column = _best(scores, neighbours + 1)
        column = entries[column]
        exact = (asked[row] * self.vectors[column]).sum(axis=1)
        # Queries that share an id are told apart by a hash of their vectors.
        names, hashes = queries["id"].to_pylist(), queries["query"].to_pylist()
        pairs = zip(row.tolist(), column.tolist(), exact.tolist())
        out = [(names[r], hashes[r], i, s) for r, c, s in pairs for i in self.ids[c] if i != names[r]]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        columns = [pa.array([o[i] for o in out], t) for i, t in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "query", "vec_id", "score"])
