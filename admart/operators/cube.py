"""Grouping over every subset of a key, with the day in every grouping set."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.model import DAY


def grouping_sets_all(columns: list[str]) -> list[list[str]]:
    """All subsets of ``columns``, largest first."""
    sets: list[list[str]] = []
    for k in range(len(columns), -1, -1):
        sets.extend([list(c) for c in combinations(columns, k)])
    return sets


def cube_with_grouping_id(
    df: DataFrame,
    columns: list[str],
    aggs: list[Column],
    day: str = DAY,
    gid_name: str = "grouping_id",
) -> DataFrame:
    """Aggregate ``df`` per day for every subset of ``columns``.

    ``grouping_id`` has one bit per column, the first column being the most
    significant; a set bit marks a left-out column (0 is the full detail).
    The day is in every grouping set, so days never mix and a day without
    rows yields no rows. Left-out columns are null, so only the grouping id
    tells a subtotal from a real null.
    """
    sets = [[F.col(day)] + [F.col(c) for c in s] for s in grouping_sets_all(columns)]
    n = len(columns)
    # grouping_id() counts the day as the top bit; it is never set, so mask it off.
    gid = (F.grouping_id(day, *columns).bitwiseAND(F.lit((1 << n) - 1))).cast("long").alias(gid_name)
    return df.groupingSets(sets, day, *columns).agg(*aggs, gid)


#: Full cells up to which an item's repeats in coarser cells are told from its rows alone.
FEW_CELLS = 32
#: Columns whose subsets fit the 64 bits of a number.
MOST_COLUMNS = 6


def _leave_out(rows: DataFrame, columns: list[str], place: int = 0) -> DataFrame:
    """Each row once for every subset of ``columns`` left out: those are null and ``_out`` has their bits, from ``place`` up."""
    subsets = F.array(*[F.lit(s << place) for s in range(1 << len(columns))])
    every = rows.withColumn("_out", F.explode(subsets))
    bits = {c: 1 << (place + len(columns) - 1 - i) for i, c in enumerate(columns)}
    return every.select(
        *[F.when(F.col("_out").bitwiseAND(bits[c]) == 0, F.col(c)).alias(c) if c in bits else F.col(c) for c in every.columns]
    )


def _seen_before(columns: list[str]) -> Column:
    """Bit g is set when one of the rows in ``_before`` falls into the same cell as this row under grouping id g.

    Two rows share a cell when every column in which they differ is left out.
    """
    n = len(columns)
    sets = [sum(1 << g for g in range(1 << n) if g & d == d) for d in range(1 << n)]
    same_cell = F.array(*[F.lit(s - (1 << 64) if s >> 63 else s).cast("long") for s in sets])

    def also(seen: Column, other: Column) -> Column:
        differ = [F.when(other[c].eqNullSafe(F.col(c)), 0).otherwise(1 << (n - 1 - i)) for i, c in enumerate(columns)]
        return seen.bitwiseOR(F.element_at(same_cell, sum(differ, F.lit(1))))

    return F.aggregate("_before", F.lit(0).cast("long"), also)


def cell_counts(rows: DataFrame, columns: list[str], item: str, few: int, day: str = DAY) -> tuple[DataFrame, DataFrame]:
    """Counts per full cell and set of repeats of the items in up to ``few`` cells a day, and the rows of all other items.

    ``rows`` holds one row per (day, columns..., item) with its weight ``_w``.
    The number of counts depends on the cells, not on how many items share them.
    """
    # Rows of a null item are spread by their cell, so they never gather in one task.
    spread = F.when(F.col(item).isNull(), F.xxhash64(*columns))
    of_item = Window.partitionBy(day, item, "_spread").orderBy(*columns)
    cells = F.count(item).over(of_item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # Null items have 0 cells. Only the count tells the parts, so they share the shuffle under the window.
    marked = rows.withColumn("_spread", spread).withColumn("_cells", cells)
    in_few = F.col("_cells") <= few
    many = marked.where(~in_few).select(day, *columns, item, "_w")
    seen = F.lit(0).cast("long")
    if few > 1:
        marked = marked.withColumn("_before", F.collect_list(F.struct(*columns)).over(of_item.rowsBetween(1 - few, -1)))
        seen = _seen_before(columns)
    counts = marked.where(in_few).select(day, *columns, item, seen.alias("_seen"), "_w").groupBy(day, *columns, "_seen")
    return counts.agg(F.count(item).alias("_n"), F.sum("_w").alias("_w")), many


def exact_distinct_cube(
    per_item: DataFrame,
    columns: list[str],
    item: str,
    weight: str | None = None,
    distinct_name: str = "distinct_count",
    weight_name: str = "weight",
    day: str = DAY,
    gid_name: str = "grouping_id",
) -> DataFrame:
    """Exact distinct count of ``item`` (and optionally a summed ``weight``) per day for every subset of ``columns``.

    ``per_item`` holds one row per (day, columns..., item). Distinct counts are
    not additive, but they become so when each item is counted only at its
    first row in a cell. Each row therefore learns from the item's earlier
    rows that day under which subsets it is a repeat:

    * rows of items in up to ``FEW_CELLS`` full cells (almost all) are counted
      per full cell and set of repeats, and only these counts are summed up
      the cube, so what is expanded is bounded by the dimensions rather than
      by the items;
    * items in more full cells keep their rows and are counted distinctly in
      each cube cell.

    Counts are summed over the first half of the columns, then over the
    second; the rows of a cell lie together from the first step on. Null items
    never count but keep their cells present (with count 0).
    """
    half = len(columns) // 2
    first, second = columns[:half], columns[half:]
    n_second = 1 << len(second)
    few = FEW_CELLS if len(columns) <= MOST_COLUMNS else 1
    marked = per_item.withColumn("_w", F.col(weight) if weight else F.lit(0))
    counts, many = cell_counts(marked, columns, item, few, day)

    # Of the repeats, only those under the subsets still to come matter after the first step.
    to_come = F.call_function("shiftrightunsigned", F.col("_seen"), F.col("_out")).bitwiseAND((1 << n_second) - 1)
    halved = _leave_out(counts, first, len(second)).withColumn("_seen", to_come if few > 1 else F.col("_seen"))
    # Each row becomes many in the second step, so partitions are not merged by their size before it.
    # They are summed up to the end where they lie, so there are twice as many as usual to keep tasks small.
    partitions = 2 * int(per_item.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halved = (
        halved.withColumnRenamed("_out", "_first")
        .repartition(partitions, day, *first, "_first")
        .groupBy(day, *columns, "_first", "_seen")
        .agg(F.sum("_n").alias("_n"), F.sum("_w").alias("_w"))
    )
    is_new = F.getbit("_seen", F.col("_out")) == 0 if few > 1 else F.lit(True)
    # A union keeps the columns of its first part. With a day of its own, the parts' common steps stay alike and run once.
    summed = _leave_out(halved, second).select(
        F.col(day).alias(day), *columns, "_first", "_out", F.when(is_new, F.col("_n")).otherwise(0).alias("_n"), "_w"
    )

    for part, place, out in [(first, len(second), "_first"), (second, 0, "_out")]:
        many = _leave_out(many, part, place).withColumnRenamed("_out", out)
        keys = [c for c in many.columns if c != "_w"]
        many = many.groupBy(*keys).agg(F.sum("_w").alias("_w"))
    many = many.groupBy(day, *columns, "_first", "_out").agg(F.count(item).alias("_n"), F.sum("_w").alias("_w"))
    # Laid out as the summed counts, so the last sum needs no shuffle of all cells.
    many = many.repartition(partitions, day, *first, "_first")

    aggs = [F.sum("_n").cast("long").alias(distinct_name)]
    if weight:
        aggs.append(F.sum("_w").cast("long").alias(weight_name))
    cube = summed.unionByName(many).groupBy(day, *columns, "_first", "_out").agg(*aggs)
    gid = (F.col("_first") + F.col("_out")).cast("long").alias(gid_name)
    return cube.select(day, *columns, *[c for c in cube.columns if c in (distinct_name, weight_name)], gid)
