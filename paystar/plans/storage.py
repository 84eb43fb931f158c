"""Table storage jobs: overwrite, append with schema merge, and compaction, each read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.sources import tables
from paystar.sources.catalog import read_payments
from paystar.sources.scratch import fresh_dir


def table_overwrite(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """General payments written over a table, partitioned by the requested columns that exist."""
    location = location or fresh_dir(spark, "overwrite")
    general, _ = read_payments(spark, source_dir)
    tables.write_table(general, location, mode="overwrite", partition_by=["program_year", "no_such_column"])
    return tables.read_table(spark, location)


def table_append(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """General payments, then research payments appended with schema merging, read back whole."""
    location = location or fresh_dir(spark, "append")
    general, research = read_payments(spark, source_dir)
    tables.write_table(general, location, mode="overwrite")
    tables.write_table(research, location, mode="append", merge_schema=True)
    return tables.read_table(spark, location)


def table_compact(spark: SparkSession, source_dir: str, location: str | None = None, spread: int = 16, most_rows: int = 100_000) -> DataFrame:
    """General payments written as many small files per program year, then compacted.

    No small file has more than ``most_rows`` rows or a share of 1 in ``spread``."""
    location = location or fresh_dir(spark, "compact")
    general, _ = read_payments(spark, source_dir)
    rows_per_file = max(1, min(most_rows, general.count() // spread))
    tables.write_table(general, location, partition_by=["program_year"], rows_per_file=rows_per_file)
    tables.compact_table(spark, location)
    return tables.read_table(spark, location)
