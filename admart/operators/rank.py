"""Top-k per group with a total order, for ranked reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them from 1.

    ``order`` must be a total order, so ties are broken deterministically.
    Spark plans this as a window with a group-limit filter that keeps only
    ``k`` rows per group before the full sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
