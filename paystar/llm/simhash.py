"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``max_distance`` bits apart have a common neighbour within half
that distance of both. So each distinct fingerprint emits all its variants within that
radius, and equal variants bring near fingerprints together. All fingerprints at one
variant are near each other, so linking them to the least of them loses no connection.

A fingerprint has thousands of variants, but few beginnings: variants are shuffled by
their first bits, and each task spells out the remaining bits of those it received.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.text import ASCII_LOWER
from paystar.operators.graph import component_labels
from paystar.sources.scratch import materialize, work_folder

BITS = 64
SEED = 42

#: Leading bits by which variants are shuffled.
LEADING = 16
REST = BITS - LEADING

#: Shingle hashes counted, and variants compared, at once.
HASHES_AT_ONCE = 1 << 16
VARIANTS_AT_ONCE = 1 << 21


def _simhash(text: bytes, shingle: int) -> int:
    words = text.translate(ASCII_LOWER).split()
    count = max(1, len(words) - shingle + 1)
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)), strict=False))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    set_bits = np.zeros(BITS, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        set_bits += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of the text's word shingles as a ``long``: a bit is set if it is in more than
    half of the shingles' 64-bit hashes, repeats included. A text of fewer words is one
    shingle; one without words, or NULL, has fingerprint 0."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_simhash(t or b"", shingle) for t in texts.to_pylist()], pa.int64())

    return hashed(text.cast("binary"))


def _flips(bits: int, most: int) -> list[np.ndarray]:
    """By number of flipped bits up to ``most``: the masks that flip so many of ``bits``."""
    return [
        np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), k)], np.uint64) for k in range(most + 1)
    ]


def _links(leading: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (fingerprint, least fingerprint at a common variant) among those that reached
    the same leading bits."""
    rest = np.uint64(REST)
    spent = np.bitwise_count((prints >> rest) ^ leading)
    start = (prints & np.uint64((1 << REST) - 1)) | (leading << rest)
    flips = _flips(REST, radius)
    variants, origins = [], []
    for used in range(radius + 1):
        at = np.flatnonzero(spent == used)
        masks = np.concatenate(flips[: radius - used + 1])
        variants.append((start[at, None] ^ masks).ravel())
        origins.append(np.repeat(prints[at], len(masks)))
    variants, origins = np.concatenate(variants), np.concatenate(origins)
    order = np.argsort(variants)
    variants = variants[order]
    same = np.zeros(len(variants) + 1, bool)
    same[1:-1] = variants[1:] == variants[:-1]
    shared = same[1:] | same[:-1]
    first = np.flatnonzero(shared & ~same[:-1])
    if not len(first):
        return np.zeros((0, 2), np.uint64)
    members = origins[order[shared]]
    starts = np.cumsum(shared)[first] - 1
    least = np.repeat(np.minimum.reduceat(members, starts), np.diff(np.append(starts, len(members))))
    pairs = np.stack([members, least], axis=1)[members != least]
    return np.unique(pairs, axis=0)


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a``, ``b``: links between the distinct longs in ``fp`` that connect all those which
    chains of steps of at most ``max_distance`` bits connect, and no others."""
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even: variants meet halfway")
    radius = max_distance // 2

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.concatenate(_flips(LEADING, radius))
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            leading = ((own >> np.uint64(REST))[:, None] ^ masks).ravel()
            order = np.argsort(leading)
            keys, starts = np.unique(leading[order], return_index=True)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(leading)), pa.int32()), pa.array(own.view(np.int64)[order // len(masks)])
            )
            yield pa.record_batch({"leading": pa.array(keys.astype(np.int32)), "fps": lists})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            lists = batch.column(1)
            keys.append(np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy())).astype(np.uint64))
            values.append(lists.flatten().to_numpy().view(np.uint64))
        leading, fps = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(leading, kind="stable")
        leading, fps = leading[order], fps[order]
        # Whole runs of equal leading bits, as many at a time as their variants allow.
        sizes = np.array([sum(len(f) for f in _flips(REST, radius - k)) for k in range(radius + 1)])
        work = np.cumsum(sizes[np.bitwise_count((fps >> np.uint64(REST)) ^ leading)])
        ends = np.append(np.flatnonzero(leading[1:] != leading[:-1]) + 1, len(fps))
        begin = 0
        while begin < len(fps):
            done = work[begin - 1] if begin else 0
            k = np.searchsorted(work[ends - 1], done + VARIANTS_AT_ONCE, "right") - 1
            end = ends[max(k, np.searchsorted(ends, begin, "right"))]
            found = _links(leading[begin:end], fps[begin:end], radius).view(np.int64)
            yield pa.record_batch({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})
            begin = end

    sent = prints.select("fp").mapInArrow(emit, "leading int, fps array<long>")
    return sent.repartition("leading").mapInArrow(meet, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int, max_distance: int, text: str = "text", key: str = "doc_id", keep: list[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: ``key``, the columns in ``keep``, ``fp`` (the SimHash as a
    long), ``component_id``, the least ``key`` among all documents that chains of
    fingerprints at most ``max_distance`` bits apart connect, itself included, and ``root``,
    a fingerprint of the component that tells it from others whose least ``key`` is the same.

    Rows with equal fingerprints are linked, whatever their text. A NULL ``key`` names no
    component; one made of such rows alone has component NULL. Copies count once: only
    distinct fingerprints are compared.
    """
    columns = dict.fromkeys([key, *keep])
    prints = materialize(docs.select(*columns, fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    with work_folder(docs.sparkSession, "simhash") as work:
        first = work.store(prints.groupBy("fp").agg(F.min(key).alias("first")))
        labels = component_labels(near_links(first, max_distance)).withColumnsRenamed({"node_id": "fp", "component_id": "root"})
        rooted = first.join(labels, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
        least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
        named = materialize(rooted.join(least, "root").select("fp", "component_id", "root"), "simhash-components")
    return prints.join(named, "fp").select(*columns, "fp", "component_id", "root")
