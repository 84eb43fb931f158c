"""Telling cheaply which rows can't have a match, so that joins with few matches shuffle few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash values are folded onto this many places, kept as words of 64 bits. So the broadcast table has at
#: most two million rows, however many keys there are.
PLACES = 1 << 27


def split_possible(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may equal a row of ``keys`` in all ``columns`` and those that don't.

    NULL equals NULL. No match is among the latter; the former hold some rows without one, more of
    them the more keys there are, and need an exact join. The columns have the same types on both sides.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(PLACES)).alias("_place")
    word, bit = F.expr("_place div 64").alias("_word"), F.expr("shiftleft(1L, cast(_place % 64 AS int))").alias("_bit")
    taken = keys.select(place).select(word, bit).groupBy("_word").agg(F.bit_or("_bit").alias("_taken"))
    marked = rows.select("*", place).select("*", word, bit).join(F.broadcast(taken), "_word", "left")
    possible = F.coalesce(F.col("_taken").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)
