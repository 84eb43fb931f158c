"""Access to a folder of landed Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paystar.sources.tables import path_exists

GENERAL_PAYMENTS = "general_payments"
RESEARCH_PAYMENTS = "research_payments"
EXTRACT_FILES = "extract_files"
EXTRACT_TEXT = "extract_text"
PEER_MANUFACTURERS = "peer_manufacturers"
EXPECTATIONS = "expectations"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def present_payments(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The general and research payment tables of a folder, None for one that is not there."""
    general, research = (
        read_table(spark, root, name) if path_exists(spark, table_path(root, name)) else None
        for name in (GENERAL_PAYMENTS, RESEARCH_PAYMENTS)
    )
    return general, research


def read_payments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The general and research payment tables of a folder."""
    return read_table(spark, root, GENERAL_PAYMENTS), read_table(spark, root, RESEARCH_PAYMENTS)
