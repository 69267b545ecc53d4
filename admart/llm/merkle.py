"""A Merkle manifest of a table: one root that changes with any row, and a proof for every row.

Rows are leaves, hashed field by field. The leaves of a group are numbered in
order; of every ``FANOUT`` neighbours, conditional aggregates put each into
the column of its slot. The columns together hash to the parent, and all
columns but a node's own are its siblings, which is what a proof needs. The
groups' roots are the leaves of one more tree.

Several levels are built in one go: a block of neighbouring leaves lies in one
partition and never holds more than ``FANOUT ** LEVELS`` rows, however large
its group is, and the blocks are the leaves of the next levels. Everything is
built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring nodes that hash to one parent.
FANOUT = 3
#: Levels built over each block of leaves at once.
LEVELS = 4

_PATH = "array<struct<left:string,right:string>>"


def field(value: Column) -> Column:
    """A value as text that cannot be taken for another: byte count, colon, value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts joined together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """Add ``pos``, each row's place in its group from 0, and ``size``, the group's rows.

    Rows are sorted over all partitions, so a large group is spread over many
    of them; only the row counts of groups and partitions are summed.
    ``groups`` must not be null.
    """
    keys = [*[F.col(g) for g in groups], *order]
    lined_up = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    rows = lined_up.withColumn("_part", F.shiftright("_at", 33))
    runs = rows.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *groups, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size")
    )
    return rows.join(runs, [*groups, "_part"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _next_level(nodes: DataFrame) -> DataFrame:
    """Hash every ``FANOUT`` neighbours of a tree into their parent and note the siblings in the members' paths.

    A tree of one node is finished and stays as it is.
    """
    slots = range(FANOUT)
    own = lambda name, slot: F.any_value(F.when(F.col("pos") % FANOUT == slot, F.col(name)), True)
    pivoted = nodes.groupBy("tree", "block", "size", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
        *[own("node", s).alias(f"node{s}") for s in slots], *[own("members", s).alias(f"members{s}") for s in slots]
    )
    column = [F.coalesce(F.col(f"node{s}"), F.lit("")) for s in slots]
    joined = lambda columns: F.concat(F.lit(""), *columns)

    def members(slot: int) -> Column:
        siblings = F.struct(joined(column[:slot]).alias("left"), joined(column[slot + 1 :]).alias("right"))
        longer = F.transform(f"members{slot}", lambda m: F.struct(m["item"].alias("item"), F.array_append(m["path"], siblings).alias("path")))
        return F.coalesce(longer, F.array())

    growing = F.col("size") > 1
    return pivoted.select(
        "tree", "block", F.ceil(F.col("size") / FANOUT).alias("size"), "pos",
        F.when(growing, digest(*column)).otherwise(F.col("node0")).alias("node"),
        F.when(growing, F.concat(*[members(s) for s in slots])).otherwise(F.col("members0")).alias("members"),
    )


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Build all trees from (tree, pos, size, node, item); one table of blocks for every ``LEVELS`` levels, the last holds the roots."""
    found, nodes = [], leaves
    while True:
        start = nodes.select(
            "tree", F.floor(F.col("pos") / FANOUT**LEVELS).alias("block"), "size", "pos", "node",
            F.array(F.struct("item", F.array().cast(_PATH).alias("path"))).alias("members"),
        ).repartition("tree", "block")
        for _ in range(LEVELS):
            start = _next_level(start)
        found.append(start.drop("block").checkpoint())
        if (found[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return found
        nodes = found[-1].select("tree", "pos", "size", "node", F.col("pos").alias("item"))


def _descend(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, item, above, path): each leaf's siblings up to the root of all, given (tree, above, path) of each tree's root."""
    over = above.withColumn("item", F.lit(0).cast("long"))
    for level in reversed(blocks):
        higher = over.select("tree", F.col("item").alias("pos"), "above", F.col("path").alias("higher"))
        over = level.join(higher, ["tree", "pos"]).select("tree", "above", "higher", F.explode("members").alias("member"))
        over = over.select("tree", F.col("member.item").alias("item"), "above", F.concat("member.path", "higher").alias("path"))
    return over


def manifest(rows: DataFrame, leaf: Column, group: Column, order: list[Column], keep: list[str]) -> DataFrame:
    """(keep..., leaf, subroot, root, path): every row's leaf hash, its group's root, the table's root and its proof.

    Groups are compared as text, null being one of them, and ordered with null
    first, then by their UTF-8 bytes. Rows of a group are ordered by ``order``,
    then by their leaf and the kept columns, so equal rows are leaves of their
    own side by side. ``path`` lists, from the leaf upwards, the hashes left
    and right of the way to the root. An empty table has no rows and no root.
    """
    named = rows.select(
        field(group).alias("tree"), group.cast("string").alias("group"), leaf.alias("node"), F.struct(*keep).alias("kept"),
        F.struct(*[o.alias(f"order{i}") for i, o in enumerate(order)]).alias("order"),
    )
    leaves = numbered(named, ["tree"], [F.col("order"), F.col("node"), F.to_json("kept")])
    blocks = _climb(leaves.select("tree", "pos", "size", "node", F.struct("node", "kept").alias("item")))
    groups = leaves.select("tree", "group").distinct()
    subroots = blocks[-1].select("tree", F.col("node").alias("subroot")).join(groups, "tree").withColumn("all", F.lit("all"))
    tops = numbered(subroots, ["all"], [F.col("group").asc_nulls_first()])
    upper = _climb(tops.select(F.col("all").alias("tree"), "pos", "size", F.col("subroot").alias("node"), F.struct("tree", "subroot").alias("item")))
    root = upper[-1].select("tree", F.struct(F.col("node").alias("root")).alias("above"), F.array().cast(_PATH).alias("path"))
    placed = _descend(upper, root).select("item.tree", F.struct("item.subroot", "above.root").alias("above"), "path")
    return _descend(blocks, placed).select("item.kept.*", F.col("item.node").alias("leaf"), "above.subroot", "above.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give; it equals the table's root if the row is as it was."""
    return F.aggregate(path, leaf, lambda node, siblings: digest(siblings["left"], node, siblings["right"]))


def siblings(path: Column) -> Column:
    """All hashes of a proof in one text, level by level from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
