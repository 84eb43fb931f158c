"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components
in Map-Reduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds, each a few
aggregations and joins, so no component or neighbourhood is ever gathered in one
task. The least neighbour of each node is a partial aggregate that is written before
it is joined back: both join sides then come straight from a shuffle, and adaptive
execution splits the partition of a node with very many neighbours. Written tables
also cut the lineage, so a lost executor only recomputes the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paystar.sources.scratch import WorkFolder, materialize, work_folder


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(directed: DataFrame, work: WorkFolder) -> DataFrame:
    return work.store(directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))


def _large_star(edges: DataFrame, work: WorkFolder) -> DataFrame:
    d = _both_ways(edges)
    spokes = d.where(F.col("b") > F.col("a")).join(_least_neighbour(d, work), "a")
    return spokes.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, work: WorkFolder) -> DataFrame:
    d = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    m = _least_neighbour(d, work)
    spokes = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    hubs = m.select("a", F.col("m").alias("b"))
    return spokes.unionByName(hubs).where(F.col("a") != F.col("b")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node_id``, ``component_id`` (the least node id of its component) for every node
    that an edge joins to another one. ``edges`` has columns ``a`` and ``b`` (either
    orientation); edges with a NULL end and loops join nothing."""
    with work_folder(edges.sparkSession, "components") as work:

        def stored(df: DataFrame) -> tuple[DataFrame, dict]:
            # Distinct edges: their number and combined hash tell whether a round changed any.
            seen = Observation()
            table = work.store(df.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")))
            return table, seen.get

        e, state = stored(
            edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )
        while state["n"]:
            before = state
            e, state = stored(_small_star(work.store(_large_star(e, work)), work))
            if state == before:
                break
        # Every edge now joins a node to the least node of its component.
        spokes = e.select(F.col("a").alias("node_id"), F.col("b").alias("component_id"))
        centres = e.select(F.col("b").alias("node_id"), F.col("b").alias("component_id")).distinct()
        return materialize(spokes.unionByName(centres), "component-labels")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node_id``, ``component_id`` (the least node id of its component) for every node.

    ``nodes`` has a column ``node``; ``edges`` is as for ``component_labels``. A node on
    no edge is its own component.
    """
    all_nodes = nodes.select(F.col("node").alias("node_id")).distinct()
    return all_nodes.join(component_labels(edges), "node_id", "left").select(
        "node_id", F.coalesce("component_id", "node_id").alias("component_id")
    )
