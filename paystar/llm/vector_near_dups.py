"""Near-duplicate vectors through an index of pivot permutations.

Some vectors serve as pivots. Every vector is described by its nearest pivots in order, and
stands in the inverted lists of these. Near vectors see nearly the same pivots, so the pivots that
a pair shares are counted; with two or more it is a candidate, whose cosine is then checked. Pivots lie apart: many of
them inside one dense group would share its members out among lists that don't meet.

A pair is judged once: in the list of the pivot nearest to both, or if these differ, of the
first pivot it shares. Equal vectors are compared as one. Long lists are split into blocks,
and each task compares two blocks as matrices, handing on only sums per vector and the links
that connect it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.vectors import filled, matrix, usable
from paystar.operators.graph import component_labels
from paystar.sources.scratch import materialize, work_folder

#: Pivots by which a vector is described.
NEAREST = 10

#: Pivots that a candidate pair shares. In a simulation with vectors of 64 random components, pairs with a
#: cosine of just 0.9 did so in 99.9 % of cases among 10,000 vectors, 99 % among a million and 96 % among 100 million.
SHARED = 2

#: Vectors tried as pivots, of n: this many times the square root of n. Lists then grow as slowly.
PIVOTS = 2.0

#: Least angle between pivots, relative to the widest angle of a link. Groups held together by
#: links are then not much wider than the surroundings of one pivot.
APART = 1.5

#: Vectors of a list in one block, and the part of a list that holds vectors of several homes.
BLOCK = 2_000
MIXED = -1


def _connecting(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same of ``size`` items as those from ``left`` to ``right``."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], least)
        np.minimum.at(label, label[right], least)
        label = label[label]
        if (label == before).all():
            others = np.flatnonzero(label != np.arange(size))
            return others, label[others]


def _apart(vecs: np.ndarray, threshold: float) -> np.ndarray:
    """Those of ``vecs``, of length 1, that lie apart from all kept before them."""
    limit = math.cos(min(math.pi, APART * math.acos(max(-1.0, min(1.0, threshold)))))
    free, kept = np.ones(len(vecs), bool), []
    for i in range(len(vecs)):
        if free[i]:
            kept.append(i)
            free &= vecs @ vecs[i] < limit
    return vecs[kept]


def near_vectors(vectors: DataFrame, threshold: float, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row per row of ``vectors``: ``row`` (its columns), ``n_links`` (other rows found with a
    cosine of ``threshold`` or more) and ``component_id`` (the least ``key`` that links reach,
    itself included).

    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing. Of
    different lengths, the shorter ones count as filled up with zeros. A NULL ``key`` links but
    names no component.
    """
    spark = vectors.sparkSession
    with work_folder(spark, "near-vectors") as work:
        size = vectors.agg(F.max(F.when(usable(F.col(vector)), F.size(vector)))).first()[0] or 0
        plain = F.when(
            usable(F.col(vector)),  # adding 0.0 turns -0.0 into 0.0
            filled(F.transform(vector, lambda x: x.cast("double") + F.lit(0.0)), size, F.lit(0.0)),
        )
        present = F.when(F.exists(plain, lambda x: x != 0), plain)
        rows = vectors.select(F.struct("*").alias("row"), F.col(key).alias("id"), present.alias("vec")).select(
            "row", "id", "vec", F.when(F.col("vec").isNotNull(), F.struct(F.xxhash64("vec").alias("a"), F.xxhash64(F.lit(1), "vec").alias("b"))).alias("same")
        )
        distinct = work.store(
            rows.where(F.col("vec").isNotNull()).groupBy("same")
            .agg(F.first("vec").alias("vec"), F.min("id").alias("first"), F.count("*").alias("times"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        count = distinct.count()
        if not count:
            return rows.select("row", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
        found = _links(distinct, count, size, threshold, work)
        roots = component_labels(found.where(F.col("to").isNotNull()).select(F.col("node").alias("a"), F.col("to").alias("b")))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        named = distinct.select("same", "node", "first", "times").join(links, "node", "left").join(
            roots.select(F.col("node_id").alias("node"), F.col("component_id").alias("root")), "node", "left"
        ).withColumn("root", F.coalesce("root", "node"))
        named = work.store(named)
        least = named.groupBy("root").agg(F.min("first").alias("component"))
        result = materialize(
            named.join(least, "root").select("same", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links"), "component"),
            "vector-components",
        )
    # Rows without a usable vector match nothing; their own ids spread them over the tasks.
    spread = F.coalesce("same", F.struct(F.coalesce(F.xxhash64("id"), F.lit(0)).alias("a"), F.lit(None).cast("long").alias("b")))
    return rows.select("row", "id", spread.alias("same")).join(result, "same", "left").select(
        "row", F.coalesce("links", F.lit(0)).alias("n_links"), F.when(F.col("links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id")
    )


def _links(distinct: DataFrame, count: int, size: int, threshold: float, work) -> DataFrame:
    """``node``, ``links`` (rows linked to it) and, on rows of their own, links ``to`` other nodes
    that connect all those linked."""
    spark = distinct.sparkSession
    chosen = distinct.orderBy(F.col("same.a"), "same").limit(math.ceil(PIVOTS * math.sqrt(count))).select("vec").toArrow()
    pivots = matrix(chosen["vec"].combine_chunks(), size)
    pivots = spark.sparkContext.broadcast(_apart(pivots / np.linalg.norm(pivots, axis=1, keepdims=True), threshold))
    nearest = min(NEAREST, len(pivots.value))

    def describe(batches):
        for batch in batches:
            vecs = matrix(batch.column(2), size)
            near = np.argpartition(-(vecs @ pivots.value.T), nearest - 1, axis=1)[:, :nearest]
            order = np.argsort(-np.take_along_axis(vecs @ pivots.value.T, near, axis=1), axis=1)
            ends = pa.array(np.arange(len(vecs) + 1) * nearest, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.take_along_axis(near, order, axis=1).ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["node", "times", "vec", "pivots"])

    described = work.store(distinct.select("node", "times", "vec").mapInArrow(describe, "node long, times long, vec array<double>, pivots array<int>"))
    entries = described.select("*", F.col("pivots")[0].cast("long").alias("home"), F.explode("pivots").alias("pivot"))
    # Vectors with the same nearest pivot, their home, meet in its list. Where many of them stand
    # in another list, they get blocks of their own, which aren't compared with each other.
    apart = (F.col("home") != F.col("pivot")) & (F.col("count") > BLOCK)
    parts = entries.groupBy("pivot", "home").count().groupBy("pivot", F.when(apart, F.col("home")).otherwise(MIXED).alias("part")).agg(
        F.ceil(F.sum("count") / BLOCK).alias("blocks")
    )
    numbers = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.shiftleft("part", 32) + i)
    lists = work.store(parts.groupBy("pivot").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "blocks"))).alias("parts"), F.flatten(F.collect_list(numbers)).alias("all")
    ))
    part = F.when(F.map_contains_key("parts", F.col("home")), F.col("home")).otherwise(MIXED)
    own = F.shiftleft("part", 32) + F.pmod(F.xxhash64("node"), F.col("parts")[F.col("part")])
    others = F.filter("all", lambda b: (F.col("part") == MIXED) | (F.shiftright(b, 32) != F.col("part")))
    paired = entries.join(lists, "pivot").withColumn("part", part).select("*", own.alias("block"), F.explode(others).alias("other")).select(
        "node", "times", "vec", "pivots", "pivot", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = {c: group[c].combine_chunks() if isinstance(group[c], pa.ChunkedArray) else group[c] for c in group.column_names}
        node, times, block = (column[c].to_numpy() for c in ("node", "times", "block"))
        pivot, low, high = (column[c][0].as_py() for c in ("pivot", "low", "high"))
        vecs = matrix(column["vec"], size)
        vecs = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
        seen = matrix(column["pivots"], nearest)
        names, at = np.unique(seen, return_inverse=True)
        marks = np.zeros((len(node), len(names)), np.float32)
        marks[np.arange(len(node))[:, None], at.reshape(seen.shape)] = 1
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        earlier = int(np.searchsorted(names, pivot))
        home = seen[:, 0]
        here = np.where(home[a, None] == home[b], home[a, None] == pivot, marks[a, :earlier] @ marks[b, :earlier].T == 0)
        candidates = (marks[a] @ marks[b].T >= min(SHARED, nearest)) & here
        if low == high:
            np.fill_diagonal(candidates, False)
        some_a, some_b = candidates.any(axis=1), candidates.any(axis=0)
        a, b = a[some_a], b[some_b]
        near = (vecs[a] @ vecs[b].T >= threshold) & candidates[np.ix_(some_a, some_b)]
        links = np.zeros(len(node), np.int64)
        links[a] += near @ times[b]
        if low != high:
            links[b] += times[a] @ near
        i, j = np.nonzero(near)
        left, right = _connecting(a[i], b[j], len(node))
        linked = np.flatnonzero(links)
        return pa.table({
            "node": pa.array(np.concatenate([node[linked], node[left]])),
            "links": pa.array(np.concatenate([links[linked], np.zeros(len(left), np.int64)])),
            "to": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(node[right])]),
        })

    return work.store(paired.groupBy("pivot", "low", "high").applyInArrow(compare, "node long, links long, to long"))
