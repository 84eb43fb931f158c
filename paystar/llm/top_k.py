"""Exact search for the vectors with the highest inner products.

Each task keeps one sorted list of its vectors per component and reads all lists in order, from the
end that a query favours. What they yield gives every vector a lower and an upper bound of its score:
components not read yet lie between the list's far end and the place reached. Once few vectors can
still be among the best, reading stops and their scores are resolved. No vector is looked up before that.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.vectors import filled, matrix, usable
from paystar.sources.scratch import fresh_dir, work_folder

#: Queries that go to all tasks at a time, and vectors whose lists a task holds at once.
QUERIES_AT_ONCE = 1_024
VECTORS_AT_ONCE = 8_192

#: Shares of the lists after which the bounds are compared, and the share of vectors that
#: may be left for their scores to be resolved.
DEPTHS = (0.5, 0.8, 1.0)
LEFT = 0.05

#: Doubles hold all integers up to here.
EXACT = 1 << 53


def _best(vectors: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """By query: the places of at least its ``k`` best vectors, ties included, their scores, and the share
    of the lists that was read."""
    count, size = vectors.shape
    bound = int(np.abs(vectors).max(initial=0).astype(object)) * int(np.abs(queries).max(initial=0).astype(object)) * size
    numbers = np.float64 if bound < EXACT else object  # Python's integers have no end
    order = np.argsort(vectors, axis=0)
    lists = np.take_along_axis(vectors, order, axis=0).astype(numbers)
    weights, k = queries.astype(numbers), min(k, count)
    best: list = [None] * len(queries)
    asking = np.arange(len(queries))
    # Lists are read from the top for positive weights and from the bottom for negative ones. What they
    # yield is kept by vector, so that one product adds it up for all queries.
    (from_top, from_bottom), (unread_top, unread_bottom) = np.zeros((2, count, size), numbers), np.ones((2, count, size), bool)
    read = 0
    for depth in DEPTHS:
        until = int(np.ceil(depth * count))
        for part, kept, unread in ((slice(count - until, count - read), from_top, unread_top), (slice(read, until), from_bottom, unread_bottom)):
            np.put_along_axis(kept, order[part], lists[part], axis=0)
            np.put_along_axis(unread, order[part], False, axis=0)
        read = until
        up, down = np.maximum(weights[asking], 0), np.minimum(weights[asking], 0)

        def scores_if(top: np.ndarray, bottom: np.ndarray, up=up, down=down) -> np.ndarray:
            """The scores if components not read yet had these values."""
            return up @ np.where(unread_top, top, from_top).T + down @ np.where(unread_bottom, bottom, from_bottom).T

        upper = scores_if(lists[count - read], lists[read - 1])
        lower = upper if read == count else scores_if(lists[0], lists[-1])
        possible = upper >= np.partition(lower, count - k, axis=1)[:, count - k, None]
        done = (possible.sum(axis=1) <= max(k, LEFT * count)) | (read == count)
        for at in np.flatnonzero(done):
            rows = np.flatnonzero(possible[at])
            scores = upper[at, rows] if read == count else vectors[rows].astype(numbers) @ weights[asking[at]]
            best[asking[at]] = rows, scores, read / count
        asking = asking[~done]
        if not len(asking):
            break
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` best partners of each row that ``is_query`` marks, among all other rows:
    ``query_id``, ``rank`` from 1, ``key``, ``score`` and ``lists_read``, the share of the sorted lists that the
    query had read when this partner was found (it depends on how the vectors are spread over tasks).

    Components count as ``floor(scale * x)``; the score is the integer inner product, and ties go
    to the smaller key (NULL first). Vectors that are NULL or hold NULL or non-finite components
    take no part; shorter vectors count as filled up with zeros. Scores beyond the range of a
    ``long`` are set to its end.

    Queries are taken in blocks of bounded size, each against all rows; a task hands on ``k``
    rows for each query and block of vectors.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "top-k")
    with work_folder(spark, "top-k-vectors") as work:
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        kept = vectors.where(usable(F.col(vector))).select(
            F.monotonically_increasing_id().alias("at"), F.col(key).alias("id"), whole.alias("vec"), F.coalesce(is_query, F.lit(False)).alias("asks")
        )
        rows = work.store(kept)
        size, asked = rows.agg(F.coalesce(F.max(F.size("vec")), F.lit(0)), F.count_if("asks")).first()
        blocks = max(1, -(-asked // QUERIES_AT_ONCE))
        padded = rows.select("at", "id", filled(F.col("vec"), size, F.lit(0).cast("long")).alias("vec"), "asks")
        id_type = vectors.schema[key].dataType
        for block in range(blocks):
            chosen = padded.where(F.col("asks") & (F.pmod(F.xxhash64("at"), F.lit(blocks)) == block)).toArrow()
            shared = spark.sparkContext.broadcast((chosen["at"].to_numpy(), matrix(chosen["vec"].combine_chunks(), size)) if chosen.num_rows else None)

            def search(batches, shared=shared):
                if shared.value is None:
                    return
                asking, queries = shared.value
                held, count = [], 0

                def answers() -> pa.RecordBatch:
                    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    at, vecs = table.column(0).to_numpy(), matrix(table.column(2), size)
                    by_id = np.empty(len(at), np.int64)
                    by_id[pc.sort_indices(table.column(1), null_placement="at_start")] = np.arange(len(at))
                    query, place, score, read = [], [], [], []
                    for q, (found, scores, share) in enumerate(_best(vecs, queries, k + 1)):
                        other = at[found] != asking[q]
                        found, scores = found[other], scores[other]
                        first = np.lexsort((by_id[found], -scores))[:k]
                        found, scores = found[first], scores[first]
                        query.append(np.full(len(found), asking[q]))
                        place.append(found)
                        score.append(np.array([min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in scores], np.int64))
                        read.append(np.full(len(found), share))
                    ids = table.column(1).take(pa.array(np.concatenate(place)))
                    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(query)), ids, pa.array(np.concatenate(score)), pa.array(np.concatenate(read))], ["asking", "id", "score", "lists_read"])

                for batch in batches:
                    held.append(batch)
                    count += len(batch)
                    if count >= VECTORS_AT_ONCE:
                        yield answers()
                        held, count = [], 0
                if count:
                    yield answers()

            found = padded.select("at", "id", "vec").mapInArrow(search, f"asking long, id {id_type.simpleString()}, score long, lists_read double")
            order = Window.partitionBy("asking").orderBy(F.col("score").desc(), "id")
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            names = rows.where("asks").select(F.col("at").alias("asking"), F.col("id").alias("query_id"))
            ranked.join(names, "asking").select("query_id", "rank", F.col("id").alias(key), "score", "lists_read").write.parquet(os.path.join(folder, f"block={block}"))
            shared.unpersist()
    return spark.read.parquet(folder).select("query_id", "rank", key, "score", "lists_read")
