"""Type 2 history of an attribute: maximal runs of equal values as validity ranges.

A per-key window would put every row of a key in one task, and one key (for example
the ``UNKNOWN`` recipient) may hold a large share of all rows. Instead the rows are
range-sorted globally, given dense positions, and compared with their predecessor
through an equi-join on position, which is unique and therefore spreads evenly. Run
starts are numbered and linked to the next start the same way. No task ever holds
more than its range partition, however the rows are spread over keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.sources.scratch import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_positions(df: DataFrame, order: Sequence[Column | str], label: str) -> DataFrame:
    """Adds ``_pos``: 0-based position of each row in the global ``order`` (a total order).

    The range-sorted rows are written once so their ids are stable; positions are the
    row's index within its partition plus the row count of all earlier partitions
    (one small row per partition, broadcast).
    """
    spark = df.sparkSession
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), label)
    part = F.shiftright("_mid", _ROW_BITS)
    counts = sorted((r[0], r[1]) for r in ranked.groupBy(part.alias("_part")).count().collect())
    offsets, total = [], 0
    for p, n in counts:
        offsets.append((p, total))
        total += n
    schema = T.StructType([T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())])
    table = F.broadcast(spark.createDataFrame(offsets, schema))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ranked.withColumn("_part", part)
        .join(table, "_part")
        .withColumn("_pos", F.col("_offset") + local)
        .drop("_part", "_offset", "_mid")
    )


def attribute_history(df: DataFrame, key: str, attribute: str, order: list[str], date: str) -> DataFrame:
    """Versions of ``attribute`` per ``key``: each maximal run of equal values (NULL equal to
    NULL) along ``order`` is one version, numbered from 1, valid from its first ``date``
    to the day before the next version starts; the last version is current.

    ``order`` must make the order within a key total (for example date then a unique id).
    """
    rows = dense_positions(df.select(key, attribute, *order), [key, *order], "history-rows")
    prev = rows.select((F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_pk"), F.col(attribute).alias("_pa"))
    flagged = rows.join(prev, "_pos", "left")
    is_start = F.col("_pk").isNull() | (F.col("_pk") != F.col(key)) | ~F.col(attribute).eqNullSafe(F.col("_pa"))
    starts = flagged.where(is_start).select(key, attribute, date, "_pos")
    runs = dense_positions(starts, ["_pos"], "history-runs").withColumnRenamed("_pos", "_run")
    # Written first: Spark splits a hot key of a join only if no side is an aggregate.
    first = materialize(runs.groupBy(key).agg(F.min("_run").alias("_first")), "history-first")
    following = runs.select((F.col("_run") - 1).alias("_run"), F.col(key).alias("_nk"), F.col(date).alias("_nd"))
    linked = runs.join(first, key).join(following, "_run", "left")
    same_key_next = F.col("_nk").isNotNull() & (F.col("_nk") == F.col(key))
    return linked.select(
        key,
        (F.col("_run") - F.col("_first") + 1).cast("int").alias("version"),
        F.col(attribute),
        F.col(date).alias("valid_from"),
        F.when(same_key_next, F.date_sub(F.col("_nd"), 1)).alias("valid_to"),
        (~same_key_next).alias("is_current"),
    )
