"""Hash trees over datasets, with a witness for every row.

The rows of each tree are its leaves, in order. Every eight consecutive nodes (the last ones:
fewer) become one node above them, until a single one remains. The trees' roots, ordered by
name, are in turn the leaves of a last tree, whose root stands for the whole dataset.

A witness lists, level by level, what to hash a node with; it proves that a row belongs to
the dataset without reading the others. Witnesses grow while nodes are appended: a node starts
with the siblings before it, and each later sibling extends it. Blocks of leaves are built in
parallel. Their roots are appended to the next level like any node, as often as it takes to
come to one root, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.sources.scratch import WorkFolder

#: Nodes that become one node of the next level.
ARITY = 8

WITNESS = "array<struct<before: string, after: string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of values, each written as its size in bytes, a colon and its text.
    NULL is written as ``-``, so different rows never give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to under its witness."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class _Node:
    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str, before: str) -> None:
        self.digest, self.before, self.after, self.parent = digest, before, [], None


class GrowingTree:
    """Open subtrees, one unfinished run of nodes per level, and the partial witness of each node."""

    def __init__(self) -> None:
        self._open: list[list[_Node]] = [[]]

    def append(self, digest: str, level: int = 0) -> _Node:
        run = self._open[level]
        node = _Node(digest, "".join(sibling.digest for sibling in run))
        for sibling in run:
            sibling.after.append(digest)
        run.append(node)
        if len(run) == ARITY:
            self._finish(level)
        return node

    def _finish(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        if level + 1 == len(self._open):
            self._open.append([])
        parent = self.append(hashlib.sha256("".join(n.digest for n in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def close(self, levels: int) -> str:
        """Finish what is open below ``levels``, where a single node must remain; returns its digest."""
        for level in range(levels):
            if self._open[level]:
                self._finish(level)
        (root,) = self._open[levels]
        return root.digest


def witness_of(node: _Node) -> list[tuple[str, str]]:
    """What to put before and after a node's digest on its way up."""
    steps = []
    while node.parent is not None:
        steps.append((node.before, "".join(node.after)))
        node = node.parent
    return steps


def _grow(block: pa.Table, most_levels: int) -> tuple[list[_Node], str]:
    """The nodes of a block in a tree, and the block's root: ``most_levels`` up, or less if that
    is the root of all."""
    levels = 0
    while levels < most_levels and ARITY**levels < block["total"][0].as_py():
        levels += 1
    tree = GrowingTree()
    nodes = [tree.append(d) for d in block["digest"].to_pylist()]
    return nodes, tree.close(levels)


def _block_root(block: pa.Table, levels: int) -> pa.Table:
    _, root = _grow(block.sort_by("place"), levels)
    first = block.slice(0, 1)
    blocks = -(-first["total"][0].as_py() // ARITY**levels)
    return pa.table({"tree": first["tree"], "place": first["block"], "digest": [root], "total": pa.array([blocks], pa.int64())})


def _extend(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The nodes of a block with their witnesses, up to where the one of the block's root ends."""
    block = block.sort_by("place")
    nodes, _ = _grow(block, levels)
    rest = [(s["before"], s["after"]) for s in above["witness"][0].as_py()]
    before, after, ends = [], [], [0]
    for node in nodes:
        for left, right in (*witness_of(node), *rest):
            before.append(left)
            after.append(right)
        ends.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
    witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
    roots = [pa.array([above["roots"][0].as_py()] * len(nodes), pa.list_(pa.string()))]
    columns = [block["tree"], block["place"], block["row"], block["digest"], witness, pa.chunked_array(roots)]
    return pa.table(columns, names=["tree", "place", "row", "digest", "witness", "roots"])


def _placed(nodes: DataFrame, work: WorkFolder) -> DataFrame:
    """``nodes`` with their ``place`` in their tree and the tree's size ``total``.

    Rows are sorted into ranges, which may cut a tree anywhere; only the number of rows per tree
    and range is summed up, so a tree that holds most rows needs no task of its own.
    """
    order = ["tree", "order", "digest"]
    ranges = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = work.store(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("id")))
    sizes = ranges.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("tree").orderBy("range")) - F.col("size")
    total = F.sum("size").over(Window.partitionBy("tree"))
    starts = sizes.select("tree", "range", (F.col("first") - earlier).alias("shift"), total.alias("total"))
    return ranges.join(starts, ["tree", "range"]).select("tree", (F.col("id") - F.col("shift")).alias("place"), "total", "digest", "row")


def _witnessed(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], size: int, work: WorkFolder) -> DataFrame:
    """``nodes`` with ``witness`` and ``roots``. ``above`` gives the witness and the roots of each
    tree's root, from the table of these. A task builds ``size`` levels of a tree."""
    row = nodes.schema["row"].dataType.simpleString()
    block = F.expr(f"place div {ARITY**size}").alias("block")
    levels = [work.store(_placed(nodes, work))]
    while True:
        blocks = levels[-1].select("tree", "place", "total", "digest", block)
        roots = blocks.groupBy("tree", "block").applyInArrow(lambda b: _block_root(b, size), "tree string, place long, digest string, total long")
        levels.append(work.store(roots))
        if not levels[-1].where(F.col("total") > 1).limit(1).count():
            break
    found = above(levels.pop())
    for level in reversed(levels):
        inner = level if "row" in level.columns else level.withColumn("row", F.lit(None).cast(row))
        grouped = inner.select("*", block).groupBy("tree", "block")
        upper = found.select("tree", F.col("place").alias("block"), "witness", "roots").groupBy("tree", "block")
        schema = f"tree string, place long, row {row}, digest string, witness {WITNESS}, roots array<string>"
        found = grouped.cogroup(upper).applyInArrow(lambda b, a: _extend(b, a, size), schema)
    return found


def witnessed(leaves: DataFrame, tree: str, order: Sequence[str], digest: str = "leaf", block_levels: int = 4) -> DataFrame:
    """One row per row of ``leaves``: ``row`` (its columns), ``digest``, ``witness``, ``subroot`` (the
    root of its tree) and ``root`` (of the dataset).

    ``tree`` names the column that tells trees apart; its values are ordered as text, NULL first and
    a tree of its own. Leaves ascend by the columns of ``order`` (NULL first), then by digest, so
    repeated rows don't matter. No leaves give no rows. ``leaves`` should hold few columns, as
    they are shuffled; digests are taken before. A task builds ``block_levels`` levels over up to
    ``8 ** block_levels`` nodes. Intermediate tables stay in the shared scratch folder.
    """
    work = WorkFolder(leaves.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    nodes = leaves.select(name.alias("tree"), F.struct(*order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))

    def top(roots: DataFrame) -> DataFrame:
        """The witnesses of the trees' roots in the tree above them."""
        named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))
        whole = _witnessed(named, _end, block_levels, work)
        return work.store(whole.select("row.tree", F.lit(0).cast("long").alias("place"), "witness", F.array("digest", F.get("roots", F.lit(0))).alias("roots")))

    return _witnessed(nodes, top, block_levels, work).select("row", "digest", "witness", F.get("roots", F.lit(0)).alias("subroot"), F.get("roots", F.lit(1)).alias("root"))


def _end(roots: DataFrame) -> DataFrame:
    return roots.select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.array("digest").alias("roots"))
