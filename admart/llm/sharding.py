"""Shards whose rows lie close together in several columns at once.

Each column is quantised to a few bits, and a Hilbert curve runs through the
cells of that grid so that neighbours on the curve are neighbours in every
column. Sorting by the curve and cutting the order into equal runs gives files
with narrow value ranges in all columns, which readers can skip by their
minimum and maximum statistics. Everything is built from Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.running import total_before

#: Bits per quantised column; three columns give 32,768 cells.
BITS = 5
#: Slices that a cell's rows are ranked in, so that one common cell is many tasks' work.
SLICES = 1024


def by_size(column: Column, bits: int = BITS) -> Column:
    """Quantise a number by its magnitude; null and anything below 1 is cell 0. Four cells to each doubling of sizes from 32 on."""
    steps = F.floor(4 * F.log2(F.greatest(column.cast("double"), F.lit(1.0)) / 32))
    return F.coalesce(F.greatest(F.lit(0), F.least(steps, F.lit((1 << bits) - 1))), F.lit(0)).cast("int")


def by_value(column: Column, bits: int = BITS) -> Column:
    """Quantise a text column so that equal values share a cell; null is a value of its own."""
    hashed = F.crc32(F.coalesce(column.cast("string"), F.lit("\x00")).cast("binary"))
    return (hashed % (1 << bits)).cast("int")


def with_curve(cells: DataFrame, axes: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``, each cell's position on the Hilbert curve through a grid with ``bits`` bits per axis.

    From the highest bit down, each step reflects or swaps the lower bits of
    the axes so that the curve enters and leaves every sub-cube at
    neighbouring corners; the Gray-coded bits of all axes are then interleaved.
    """
    n = len(axes)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    turns = F.array(*[F.struct(F.lit(q).alias("bit"), F.lit(i).alias("axis")) for q in levels for i in range(n)])

    def turn(point: Column, at: Column) -> Column:
        first, own = F.get(point, F.lit(0)), F.get(point, at["axis"])
        reflect = own.bitwiseAND(at["bit"]) != 0
        change = F.when(reflect, at["bit"] - 1).otherwise(first.bitwiseXOR(own).bitwiseAND(at["bit"] - 1))
        moved = lambda axis: (axis == 0) | ((axis == at["axis"]) & ~reflect)
        return F.transform(point, lambda v, axis: F.when(moved(axis), v.bitwiseXOR(change)).otherwise(v))

    def all_xor(columns: list[Column]) -> Column:
        return reduce(lambda a, b: a.bitwiseXOR(b), columns)

    point = F.aggregate(turns, F.array(*[F.col(a).cast("int") for a in axes]), turn)
    coded = [all_xor([F.get("_point", F.lit(j)) for j in range(i + 1)]).alias(f"_gray{i}") for i in range(n)]
    tail = all_xor([F.lit(0), *[F.when(F.col(f"_gray{n - 1}").bitwiseAND(q) != 0, q - 1).otherwise(0) for q in levels]])
    bit = lambda i, b: F.shiftleft(F.shiftright(F.col(f"_gray{i}").bitwiseXOR(F.col("_tail")), b).bitwiseAND(1).cast("long"), b * n + n - 1 - i)
    curve = reduce(lambda a, b: a + b, [bit(i, b) for i in range(n) for b in range(bits)])
    return (
        cells.withColumn("_point", point).select(*cells.columns, *coded).withColumn("_tail", tail).select(*cells.columns, curve.alias("curve"))
    )


def shards(rows: DataFrame, axes: dict[str, Column], order: list[str], n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: the row's shard and its place there, both counted from 0.

    ``axes`` gives up to four quantised columns of ``BITS`` bits. Rows are
    ordered along the Hilbert curve, within a cell by a hash of ``order`` and
    then by ``order``; shard sizes differ by one row at most. A common cell is
    ranked in ``SLICES`` slices, and only the cells' row counts, at most
    ``2 ** (BITS * len(axes))`` of them, meet in one task.
    """
    names = [f"_axis{i}" for i in range(len(axes))]
    mark = F.shiftrightunsigned(F.xxhash64(*order), 1)
    placed = rows.select("*", *[c.alias(n) for n, c in zip(names, axes.values(), strict=True)], mark.alias("_mark"))
    placed = placed.withColumn("_slice", F.floor(F.col("_mark") / (2**63 // SLICES)).cast("int"))
    cells = with_curve(placed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")), names)
    along = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        *names, F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_first"), F.sum("_n").over(Window.partitionBy()).alias("_all")
    )
    ranked = total_before(placed, names, "_slice", ["_mark", *order], F.lit(1), "_rank").join(starts, names)
    rank, small = F.col("_first") + F.col("_rank"), F.expr(f"_all div {n_shards}")
    larger = F.col("_all") % n_shards  # so many shards come first and take one row more
    in_larger = rank < larger * (small + 1)
    after = rank - larger * (small + 1)
    shard = F.when(in_larger, F.floor(rank / (small + 1))).otherwise(larger + F.floor(after / small))
    slot = F.when(in_larger, rank % (small + 1)).otherwise(after % small)
    return ranked.select(*rows.columns, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
