"""Running totals over groups of any size.

A window over a whole group puts the group in one task. Here the caller cuts
each group's order into slices; rows are summed within their slice and the
slices' totals give each slice its start, so the largest task holds one slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _sliced(df: DataFrame, groups: list[str], slice_col: str) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """``df`` with ``_slice_key``, the windows over one slice's rows and over the slices before one in its group.

    Group and slice are one column, in which null equals null, so that rows
    sorted within their slices already lie where the slices' totals are joined.
    """
    earlier = Window.partitionBy(*[f"_slice_key.{g}" for g in groups]).orderBy(f"_slice_key.{slice_col}")
    return df.withColumn("_slice_key", F.struct(*groups, slice_col)), Window.partitionBy("_slice_key"), earlier.rowsBetween(Window.unboundedPreceding, -1)


def total_before(df: DataFrame, groups: list[str], slice_col: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``slice_col`` must rise with ``order``; rows are ordered by both. Null
    group values form a group of their own. ``value`` must not be null.
    """
    rows, own_slice, earlier = _sliced(df, groups, slice_col)
    totals = rows.groupBy("_slice_key").agg(F.sum(value).alias("_total"))
    starts = totals.select("_slice_key", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = own_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(starts, "_slice_key").select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))


def last_before(df: DataFrame, groups: list[str], slice_col: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of the same group up to and including each row.

    ``slice_col`` must rise with ``order``, which must tell all rows apart.
    A row whose slice holds no value before it takes that of an earlier slice.
    """
    rows, own_slice, earlier = _sliced(df.withColumn("_value", value), groups, slice_col)
    latest = rows.groupBy("_slice_key").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_latest"))
    starts = latest.select("_slice_key", F.last("_latest", ignorenulls=True).over(earlier).alias("_start"))
    within = own_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_within", F.last("_value", ignorenulls=True).over(within))
    return rows.join(starts, "_slice_key").select(*df.columns, F.coalesce("_within", "_start").alias(name))
