"""Removal of passages that documents repeat line by line.

Lines are hashed, and every window of consecutive lines with enough words selects its least
line hash as a fingerprint (winnowing). Two copies of a passage contain the same windows, so
they are sure to select a common fingerprint; text whose fingerprints occur once is not
looked at again. Where a fingerprint recurs, windows that grow forwards and backwards from
each line are compared in full: together they cover the whole repeated run and nothing else.
The first copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.llm.text import word_count
from paystar.sources.scratch import materialize, work_folder

#: A repeated run is removed from this number of words on.
MIN_WORDS = 50


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Windows of at least ``min_words`` words that begin or end at a line, the shortest ones:
    the document (``id``, ``copy``), lines ``from`` to ``to``, a hash of the ``content``, and the
    ``fingerprint`` with the line it stands ``at``. Lines without words count as absent."""
    body = F.trim(F.col("line"), F.lit(" \t\r"))
    lines = (
        docs.select("id", "copy", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("id", "copy", "at", word_count(F.col("line")).alias("words"), F.xxhash64(body).alias("hash"), F.length(body).alias("length"))
        .where(F.col("words") > 0)
        .repartition("id", "copy")
        .dropDuplicates(["id", "copy", "at"])
    )
    document = Window.partitionBy("id", "copy")
    placed = lines.withColumn("end", F.sum("words").over(document.orderBy("at"))).withColumn("start", F.col("end") - F.col("words"))

    def window(frame) -> Column:
        listed = F.collect_list(F.struct("hash", "length")).over(frame)
        least = F.min(F.struct("hash", "at")).over(frame)
        return F.struct(
            F.sum("words").over(frame).alias("words"), F.min("at").over(frame).alias("from"), F.max("at").over(frame).alias("to"),
            F.struct(F.xxhash64(listed).alias("hash"), F.sum("length").over(frame).alias("length")).alias("content"),
            least["hash"].alias("fingerprint"), least["at"].alias("at"),
        )

    forwards = window(document.orderBy("start").rangeBetween(0, min_words - 1))
    backwards = window(document.orderBy("end").rangeBetween(1 - min_words, 0))
    both = placed.select("id", "copy", forwards.alias("f"), backwards.alias("b"))
    return both.select("id", "copy", F.explode(F.array_distinct(F.array("f", "b"))).alias("w")).select("id", "copy", "w.*").where(
        F.col("words") >= min_words
    )


def _recurring(windows: DataFrame, by: str, place: Column) -> DataFrame:
    """Values of ``by`` that occur at two places or more, with the first place."""
    found = windows.groupBy(by).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return found.where(F.col("first") != F.col("last")).select(by, "first")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns as they were), ``text`` without later
    copies of repeated runs, and ``removed_lines``.

    A run is a series of lines with ``min_words`` words or more, equal but for white space at
    the lines' ends. Of all its copies the first by ``key`` and line stays (rows with a NULL
    key come last); if copies overlap, as in a line repeated over and over, the beginning of
    the first stays. A document that consists of later copies keeps an empty text, a NULL text
    stays NULL. Rows that agree in key and text are one document and fare alike.
    """
    named = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    with work_folder(docs.sparkSession, "repeated-lines") as work:
        windows = work.store(_windows(named.select("id", "copy", "text"), min_words))
        document = (F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("copy"))
        shared = work.store(_recurring(windows, "fingerprint", F.struct(*document, "at")).select("fingerprint"))
        candidates = work.store(windows.join(shared, "fingerprint", "left_semi"))
        begin = F.struct(*document, "from")
        repeated = work.store(_recurring(candidates, "content", begin))
        later = candidates.join(repeated, "content").where(begin != F.col("first")).select("id", "copy", "from", "to")

        earlier = Window.partitionBy("id", "copy").orderBy("from", "to")
        gap = F.col("from") > F.max("to").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + 1
        runs = later.withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("run", F.sum("gap").over(earlier))
        joined = runs.groupBy("id", "copy", "run").agg(F.min("from").alias("from"), F.max("to").alias("to"))
        removed = materialize(joined.groupBy("id", "copy").agg(F.collect_list(F.struct("from", "to")).alias("runs")), "repeated-runs")

    removed = removed.select(F.col("id").alias("r_id"), F.col("copy").alias("r_copy"), "runs")
    # The runs grow with the documents, so they are merged with them at every size.
    with_runs = named.join(removed.hint("merge"), F.col("id").eqNullSafe(F.col("r_id")) & (F.col("copy") == F.col("r_copy")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: i.between(r["from"], r["to"])))
    gone = F.aggregate("runs", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    return with_runs.select(
        "row", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(gone, F.lit(0)).alias("removed_lines"),
    )
