"""Mixing the sources of a corpus to target weights.

Each source shall contribute a given number of words: some whole passes over its documents
and a part of one more. That part is the documents whose hash lies below a threshold, so it
is found without sorting: words are summed by source and leading hash bits, the bucket in
which the running sum reaches the budget is split by the next bits, and so on until it holds
one hash. A larger budget always takes the documents of a smaller one and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.text import word_count
from paystar.sources.scratch import materialize, work_folder

#: Bits by which a bucket is split at a time. One task adds up the parts of a source's bucket,
#: so there are only 256 of them.
STEP = 8


def _targets(sources: DataFrame, weights: list[float], share: float, most: int) -> DataFrame:
    """Adds ``target`` to sources (``source``, ``source_size``): ``share`` of all words, divided by
    weight, but no source above ``most`` times its size; what it can't use goes to the others.

    In order of the weight that fills a source up, a source is full if dividing what earlier
    ones left over would fill it. One row per source is all that this sorts.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    room = F.col("source_size") * F.lit(float(most))
    by_need = Window.orderBy(room / F.col("weight"), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(nth, F.lit(len(weights)))))
    left = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", left / open_weight).withColumn("full", F.col("level") * F.col("weight") >= room)
    common = F.min(F.when(~F.col("full"), F.struct(room / F.col("weight"), F.col("source"), F.col("level")))).over(Window.partitionBy())
    return levelled.select(
        "id", "source_size", F.when(F.col("full"), room).otherwise(common["level"] * F.col("weight")).alias("target")
    )


def mix(
    docs: DataFrame, weights: list[float], share: float, most: int = 2, text: str = "text", source: str = "source", key: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``size`` in words, ``source_size`` and
    ``target`` of its source, and ``copies``: how often the mix takes it.

    Sources in order of their names, NULL last, have ``weights`` in turn and share ``share`` times
    all words; none exceeds ``most`` times its size. What is taken of a source misses its
    target by half a document at most, or by half of the rows that agree in key and text, as
    these go together. Reruns take the same documents. A NULL text has no words;
    sources without words have target 0.
    """
    # A prefix keeps the NULL source apart from all names.
    named = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("id"),
        F.xxhash64(key, text).alias("hash"), word_count(F.col(text)).alias("size"),
    )
    with work_folder(docs.sparkSession, "mix") as work:
        sizes = work.store(named.select("id", "hash", "size"))
        sources = sizes.groupBy("id").agg(F.sum("size").alias("source_size")).withColumn(
            "source", F.when(F.col("id") != "", F.substring("id", 2, 1 << 30))
        )
        passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
        bounds = work.store(
            _targets(sources, weights, share, most).withColumn("passes", passes).select(
                "*", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"),
                F.lit(None).cast("long").alias("bucket"), F.lit(0).cast("long").alias("taken"), F.lit(True).alias("open"),
            )
        )
        for shift in range(64 - STEP, -1, -STEP):
            bounds = work.store(_refined(sizes, bounds, shift))
            if not bounds.where("open").limit(1).count():
                break
        bounds = materialize(bounds.select("id", "source_size", "target", "passes", F.col("bucket").alias("last")), "mix-bounds")
    extra = F.coalesce(F.col("hash") <= F.col("last"), F.lit(False)).cast("int")
    copies = F.least(F.col("passes") + extra, F.lit(most))
    return named.join(bounds, "id").select("row", "size", "source_size", "target", copies.alias("copies"))


def _refined(sizes: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """Splits the boundary bucket of each open source by its next bits and finds the part in
    which the budget ends. Once that part is one hash, ``bucket`` becomes the last hash taken:
    this one, or the one before it if that comes nearer to the budget."""
    inside = F.col("bucket").isNull() | (F.shiftright("hash", shift + STEP) == F.col("bucket")) if shift + STEP < 64 else F.lit(True)
    rows = sizes.join(bounds.where("open").select("id", "bucket"), "id").where(inside)
    parts = rows.groupBy("id", F.shiftright("hash", shift).alias("part")).agg(
        F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    running = parts.withColumn("through", F.sum("words").over(Window.partitionBy("id").orderBy("part")))
    reached = running.join(bounds.where("open").select("id", "budget", "taken"), "id").where(
        F.col("taken") + F.col("through") > F.col("budget")
    )
    ends = reached.groupBy("id").agg(F.min(F.struct("part", "words", "through", "low", "high")).alias("end"))
    before = F.col("taken") + F.col("end.through") - F.col("end.words")
    single = F.col("end.low") == F.col("end.high")
    nearer = F.col("budget") - before >= F.col("end.words") / 2
    bucket = F.when(~single, F.col("end.part")).when(nearer, F.col("end.low")).when(
        F.col("end.low") > F.lit(-(1 << 63)), F.try_subtract(F.col("end.low"), F.lit(1))
    )
    return bounds.join(ends, "id", "left").select(
        "id", "source_size", "target", "passes", "budget",
        F.when(F.col("open"), bucket).otherwise(F.col("bucket")).alias("bucket"),
        F.coalesce(F.when(F.col("open"), before), F.col("taken")).cast("long").alias("taken"),
        (F.col("open") & F.coalesce(~single, F.lit(False))).alias("open"),
    )
