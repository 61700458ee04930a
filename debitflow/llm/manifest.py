"""Merkle manifest: one root digest vouches for a whole table, and a short proof for each of its rows.

Every group of rows has a tree of its own, whose leaves are the digests of the
rows in id order; the trees' roots are the leaves of one last tree.  A node is
the SHA-256 of its children's digests, written as hexadecimal text.

Several levels are built per shuffle: conditional aggregates spread the nodes
below a common ancestor into columns, one per slot.  Hashing neighbouring
slots gives the levels above, and leaving out a node's own slot gives its
siblings.  The shuffles carry digests only, never the rows' content, and hold
at most ``SLOTS`` nodes per key, so a group may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitflow.operators.ordering import with_global_position
from debitflow.session import cut_lineage

#: Most columns that one aggregate spreads nodes into.
SLOTS = 16
#: Tables of group roots with at most so many rows are broadcast.
MOST_BROADCAST = 100_000


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts, one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _width(fanout: int) -> tuple[int, int]:
    """Slots of a block, which are the nodes below one ancestor, and how many levels lie between them."""
    width, levels = fanout, 1
    while width * fanout <= SLOTS:
        width, levels = width * fanout, levels + 1
    return width, levels


def _spread(nodes: DataFrame, fanout: int) -> DataFrame:
    """Blocks of neighbouring nodes, with the nodes of every level up to their ancestor.

    ``nodes`` has tree, at (0, 1, ... within the tree), size (nodes of the tree)
    and digest.  A tree with a single node left gets no more levels.
    """
    width, levels = _width(fanout)
    slots = [F.max(F.when(F.col("at") % width == i, F.col("digest"))).alias(f"slot_{i}") for i in range(width)]
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / width).alias("block")).agg(F.max("size").alias("size_0"), *slots)
    blocks = blocks.select("tree", "block", "size_0", F.array_compact(F.array(*[f"slot_{i}" for i in range(width)])).alias("nodes_0"))

    def above(nodes: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.transform(runs, lambda first: digest(F.array_join(F.slice(nodes, first, fanout), "")))

    for i in range(levels):
        below = F.col(f"nodes_{i}")
        blocks = blocks.select("*", F.when(F.col(f"size_{i}") > 1, above(below)).otherwise(below).alias(f"nodes_{i + 1}"),
                               F.ceil(F.col(f"size_{i}") / fanout).alias(f"size_{i + 1}"))
    return cut_lineage(blocks)


def _with_path(nodes: DataFrame, blocks: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the column path: the siblings on each level of their block, then the block's own path."""
    width, levels = _width(fanout)
    steps = []
    for i in range(levels):
        at = F.floor(F.col("at") % width / fanout ** i).cast("int")
        before, level = at % fanout, F.col(f"own_nodes_{i}")
        steps.append(F.when(F.col(f"own_size_{i}") > 1, F.struct(
            F.array_join(F.slice(level, at - before + 1, before), "").alias("before"),
            F.array_join(F.slice(level, at + 2, F.lit(fanout - 1) - before), "").alias("after"))))
    blocks = blocks.select("tree", F.col("block").alias("own_block"), "up", *[
        F.col(f"{c}_{i}").alias(f"own_{c}_{i}") for i in range(levels) for c in ("size", "nodes")])
    return nodes.withColumn("own_block", F.floor(F.col("at") / width)).join(blocks, ["tree", "own_block"]).select(
        *nodes.columns, F.concat(F.array_compact(F.array(*steps)), "up").alias("path"))


def _grow(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The root of every tree, as (tree, digest), and the lowest blocks with the path from each to its root."""
    width, levels = _width(fanout)
    steps, most = [], nodes.agg(F.max("size")).head()[0] or 1
    while not steps or most > 1:
        steps.append(_spread(nodes, fanout))
        nodes = steps[-1].select("tree", F.col("block").alias("at"), F.col(f"size_{levels}").alias("size"),
                                 F.col(f"nodes_{levels}")[0].alias("digest"))
        most = -(-most // width)
    blocks = steps.pop().withColumn("up", F.array().cast("array<struct<before:string,after:string>>"))
    while steps:
        blocks = _with_path(steps.pop().withColumn("at", F.col("block")), blocks, fanout).withColumnRenamed("path", "up")
    return nodes.select("tree", "digest"), blocks


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, x: digest(x["before"], node, x["after"]))


def add_proofs(rows: DataFrame, group_col: str, id_col: str, leaf_col: str, fanout: int = 2) -> DataFrame:
    """``rows`` with the columns subroot, root and path (digests of the siblings from the leaf to the root).

    ``leaf_col`` holds each row's digest (see ``leaf_digest``).  Leaves stand in
    the order of ``id_col`` within their group, groups in the order of
    ``group_col``; nulls come first, and rows with equal ids are ordered by
    digest, so the same rows always give the same root.  Each ``fanout``
    neighbours get a parent; the last of a level may be fewer, even one.  A
    lone row is its group's root.  An empty table gives an empty table.
    Other columns of ``rows`` pass through, except those named like the new ones.
    """
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    rows = rows.drop("subroot", "root", "path")
    keyed = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    placed = with_global_position(
        keyed, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest").asc()], "place")
    groups = cut_lineage(placed.groupBy(F.col("group").alias("of")).agg(
        F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")))
    n_groups = groups.count()

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_groups <= MOST_BROADCAST else table

    leaves = placed.join(sized(groups), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", "digest", "row")
    subroots, below = _grow(leaves.drop("row"), fanout)

    ranked = with_global_position(subroots, [F.col("tree").asc()], "place").select(
        F.col("tree").alias("of"), F.lit(0).alias("tree"), (F.col("place") - 1).alias("at"),
        F.lit(n_groups).alias("size"), "digest")
    root, above = _grow(ranked.drop("of"), fanout)
    found = root.head()
    ends = cut_lineage(_with_path(ranked, above, fanout).select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.lit(found and found["digest"]).cast("string").alias("root"),
        F.col("path").alias("rest")))
    return _with_path(leaves.select("tree", "at", "row"), below, fanout).join(sized(ends), "tree").select(
        "row.*", "subroot", "root", F.concat("path", "rest").alias("path"))
