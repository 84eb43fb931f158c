"""Exact ranks inside groups of any size.

A window over a group puts all of it into one task. Here distinct values are sorted into
ranges, which may cut a group anywhere; each range adds what it counts to the sums of the
ranges before it, one row per group and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.sources.scratch import materialize


def same_group(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition: equal in all columns, NULL being equal to NULL."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def running_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The distinct values of each group: ``group``, ``value``, ``count`` (its rows), ``below`` (rows of
    the group with a lesser value) and ``total`` (rows of the group). NULL values don't count."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*group, value).count()
    ranges = materialize(counted.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    sums = ranges.groupBy(*group, "_range").agg(F.sum("count").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(*group, "_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_rows").over(Window.partitionBy(*group)).alias("total"))
    within = F.sum("count").over(Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("_within", F.coalesce(within, F.lit(0)))
    joined = ranges.join(sums, same_group(ranges, sums, [*group, "_range"]))
    return joined.select(*(ranges[c] for c in (*group, value, "count")), (F.col("_earlier") + F.col("_within")).alias("below"), "total")
