"""Connected components of a graph held as an edge table.

Large-star and small-star steps alternate until the edges form one star per
component, which takes a number of rounds that grows with the logarithm of
the longest chain, not with its length. Each step is an aggregation with
map-side minimums and an equi-join by node, in which a very large component
lies in one task; the edges are checkpointed every round, so nothing reaches
the driver but a row count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksum(edges: DataFrame) -> tuple:
    digest = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node; component is its smallest node.

    ``edges`` has two columns of one orderable type, in any direction and
    with repeats. Rows with a null end or with equal ends say nothing about
    other nodes and are left out, so a node without a link has no row.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = (
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint()
    )
    before = _checksum(stars)
    while before[0]:
        both_ways = stars.union(stars.select("component", "node"))
        smallest = both_ways.groupBy(F.col("node").alias("component")).agg(F.min("component").alias("low"))
        large = stars.join(smallest, "component").select("node", F.least("component", "low").alias("component"))
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        moved = large.join(lowest, "node").where(F.col("component") != F.col("low")).select("component", "low")
        after_stars = lowest.union(moved).toDF("node", "component").distinct().checkpoint()
        after = _checksum(after_stars)
        stars = after_stars
        if after == before:
            break
        before = after
    return stars
