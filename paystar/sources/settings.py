"""Session settings that suit a job while it writes, for sessions that leave them at their defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Landed payments take fifteen times their Parquet size in memory. Tasks that sort whole rows before a
#: shuffle read this much of them instead of Spark's 128 MB, and so sort without spilling.
SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "16m"}

#: Tables have few partitions, so a task keeps a file open for each instead of sorting its rows by
#: partition. This is enough for all program years in several spellings. Where there are more, Spark
#: sorts the rest.
OPEN_PARTITIONS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

#: Ids, digests and names make up most of a payment's bytes. Spark's default codec hardly shrinks them.
SMALL_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Those of the ``settings`` that the session doesn't have yet hold until the block ends."""
    added = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)
