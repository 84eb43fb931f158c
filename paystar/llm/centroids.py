"""Clustering around centroids, found by the threshold algorithm.

For every component there is a list of the centroids, sorted by their value in it. From a
vector's own value each list is walked outwards, so centroids come in the order of their
difference in that component. A centroid that turns up in any list is compared in full. One
that has turned up in none yet differs in each component by at least what the walk has come
to there; once the sum of these squares exceeds the best distance found, the search is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.vectors import matrix, usable
from paystar.sources.scratch import materialize

#: Vectors that a task compares at a time.
CHUNK = 2048

#: Scaled components stay below this in absolute value, so that squared distances fit 64 bits.
LARGEST = 2.0**27

_FAR = np.iinfo(np.int64).max


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and its squared distance; whole numbers."""
    rows, size = vectors.shape
    count = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, axis=1)
    best, cluster = np.full(rows, _FAR), np.full(rows, count)
    seen = np.zeros((rows, count), bool)
    # The next centroid of each list above the vector's value; the one below it is one place before.
    above = np.stack([np.searchsorted(values[d], vectors[:, d]) for d in range(size)], axis=1)
    below, dims, active = above - 1, np.arange(size), np.arange(rows)
    for _ in range(count):
        own = vectors[active]
        up = np.where(above < count, np.abs(values[dims, np.minimum(above, count - 1)] - own), _FAR)
        down = np.where(below >= 0, np.abs(own - values[dims, np.maximum(below, 0)]), _FAR)
        rising = up <= down
        found = order[dims, np.where(rising, above, below)]
        above, below = above + rising, below - ~rising

        new = np.zeros((len(active), count), bool)
        new[np.arange(len(active))[:, None], found] = True
        new &= ~seen[active]
        seen[active] |= new
        who, which = np.nonzero(new)
        distances = np.full(new.shape, _FAR)
        distances[who, which] = ((own[who] - centroids[which]) ** 2).sum(axis=1)
        first = distances.argmin(axis=1)
        least = distances[np.arange(len(active)), first]
        better = (least < best[active]) | ((least == best[active]) & (first < cluster[active]))
        best[active[better]], cluster[active[better]] = least[better], first[better]

        frontier = (np.minimum(up, down) ** 2).sum(axis=1)
        going = frontier <= best[active]
        if not going.any():
            break
        active, above, below = active[going], above[going], below[going]
    return cluster, best


def _scaled(lists: pa.ListArray, size: int, scale: int) -> np.ndarray:
    return np.floor(matrix(lists, size).astype(np.float64) * scale).astype(np.int64)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> list:
    """Vectors and component sums of each cluster: one row per cluster and component."""
    count, size = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                own = _scaled(batch.column(0).slice(start, CHUNK), size, scale)
                cluster, _ = nearest(own, centroids)
                np.add.at(sums, cluster, own)
                members += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(members)
        yield pa.record_batch({
            "cluster": pa.array(np.repeat(used, size), pa.int32()), "component": pa.array(np.tile(np.arange(size), len(used)), pa.int32()),
            "total": pa.array(sums[used].ravel()), "members": pa.array(np.repeat(members[used], size)),
        })

    parts = vectors.select("vector").mapInArrow(partial, "cluster int, component int, total long, members long")
    return parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("members")).collect()


def cluster(
    table: DataFrame, vector: str, size: int, clusters: int, rounds: int, scale: int, start: Column, keep: list[str] = ()
) -> DataFrame:
    """One row per vector: the columns named in ``keep``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid`` (of the cluster, scaled).

    Vectors have ``size`` components, each turned into floor(``scale`` * x). Those that are NULL,
    of another size, or hold NULL, non-finite or huge components (2^27 or more when scaled) have no row.
    The first centroids are the ``clusters`` vectors with the least ``start`` (NULL last; ties by the
    vector). Each round moves every centroid that has vectors to the floor of their mean. With fewer
    vectors than clusters each starts as a centroid of its own. A sum of distances beyond 64 bits is NULL.

    The table is read once per round. Only centroids, and one sum per centroid and component,
    pass through the driver.
    """
    spark = table.sparkSession
    fits = F.forall(F.col(vector), lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    kept = table.where(usable(F.col(vector)) & (F.size(vector) == size) & fits).select(F.col(vector).alias("vector"), start.alias("start"), F.struct(*keep).alias("row"))
    first = kept.orderBy(F.col("start").asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = _scaled(first, size, scale)
    row = kept.schema["row"].dataType.simpleString()
    if len(centroids):
        for _ in range(rounds):
            moved = centroids.copy()
            for number, component, total, members in _sums(kept, centroids, scale):
                moved[number, component] = total // members
            centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                number, distance = nearest(_scaled(part.column(0), size, scale), centroids)
                yield pa.record_batch({"row": part.column(1), "cluster": pa.array(number, pa.int32()), "distance": pa.array(distance)})

    assigned = materialize(kept.select("vector", "row").mapInArrow(assign, f"row {row}, cluster int, distance long"), "clusters")
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = assigned.groupBy("cluster").agg(exact.alias("sum"))
    total = inertia.agg(F.sum("sum").try_cast("long").alias("inertia"))
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    # One row per centroid.
    described = places.join(inertia, "cluster").select(
        "cluster", "centroid", F.col("sum").try_cast("long").alias("cluster_inertia"), total.scalar().alias("inertia")
    )
    return assigned.join(F.broadcast(described), "cluster").select("row.*", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
