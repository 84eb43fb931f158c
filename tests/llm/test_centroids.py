"""Clusters against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from paystar.llm import jobs
from paystar.llm.centroids import cluster, nearest


def test_nearest_equals_all_distances():
    rng = np.random.default_rng(3)
    for count, size, spread in ((1, 3, 5), (7, 1, 3), (12, 4, 2), (40, 16, 300)):
        vectors, centroids = rng.integers(-spread, spread, (500, size)), rng.integers(-spread, spread, (count, size))
        all_distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        got, distance = nearest(vectors, centroids)
        assert (got == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def _expected(rows: list[tuple]) -> list[tuple]:
    kept = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    x = np.floor(np.array([v for _, v in kept], np.float64) * 256).astype(np.int64)
    starts = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))
    centroids = x[starts[:40]].copy()
    for step in range(6):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        of = distances.argmin(axis=1)
        for c in set(of.tolist()) if step < 5 else ():
            centroids[c] = x[of == c].sum(axis=0) // (of == c).sum()
    least = distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, int(c), int(d), int(least[of == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(kept, of, least, strict=True)]


def test_embedding_clusters(spark, tmp_path):
    rng = np.random.default_rng(5)
    groups = rng.normal(size=(12, 64))
    rows = [(i, (groups[i % 12] + rng.normal(size=64) / 4).tolist(), 1) for i in range(300)]
    rows += [(300 + i, rows[0][1], 1) for i in range(100)] + [rows[5], (None, rows[7][1], 1), (900, None, 1), (901, [], 1)]
    rows += [(902, [1.0] * 63, 1), (903, [1.0] * 63 + [None], 1), (904, [float("nan")] * 64, 1), (905, [float("inf")] * 64, 1), (906, [0.0] * 64, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    table.repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = [tuple(r) for r in jobs.embedding_clusters(spark, str(tmp_path)).collect()]

    def key(r):
        return r[0] is None, r[0] or 0

    assert sorted(got, key=key) == sorted(_expected(rows), key=key)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1e30, 0.0])], "id long, v array<double>")
    (only,) = cluster(table, "v", 2, 5, 2, 10, F.col("id"), ["id"]).collect()
    assert tuple(only) == (1, 0, 0, 0, 0, [10, 20])
    assert cluster(table.limit(0), "v", 2, 5, 2, 10, F.col("id"), ["id"]).count() == 0
