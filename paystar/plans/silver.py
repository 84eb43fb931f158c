"""Silver: one typed, cleaned row per current payment, and each step on its own.

The build chains conform -> union -> latest_version -> clean_strings -> cast_types ->
recipient_key -> company_name_norm. It has exactly one shuffle (the version ranking
on ``payment_id``), trimmed before the exchange by a per-partition group limit; the
text cleaning and parsing run after it, on the surviving versions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators import cleanse
from paystar.operators.conform import LANDED_COLUMNS, conform_general as conform_general_rows
from paystar.operators.conform import conform_research as conform_research_rows
from paystar.operators.conform import union_sources as union_frames
from paystar.functions.text import company_name_norm as name_norm_expr
from paystar.functions.parse import parse_int
from paystar.sources.catalog import GENERAL_PAYMENTS, RESEARCH_PAYMENTS, present_payments, read_table


def conformed_payments(
    general: DataFrame | None,
    research: DataFrame | None,
    mapping: Mapping[str, str] = LANDED_COLUMNS,
) -> DataFrame:
    """Both extracts on the payment grain, stacked by name; an absent source is skipped."""
    frames = [
        conform_general_rows(general, mapping) if general is not None else None,
        conform_research_rows(research, mapping) if research is not None else None,
    ]
    return union_frames(frames)


def prepare(conformed: DataFrame) -> DataFrame:
    """Clean, type and key conformed rows (row by row)."""
    return cleanse.prepare_payments(conformed)


def build_silver(conformed: DataFrame) -> DataFrame:
    """Reduce the conformed payments to one current version per payment, then clean,
    type and key the survivors.

    The version ranking reads the raw rows (only the year is parsed to order them), so
    the per-row text work runs after the shuffle, in parallel and on survivors only.
    """
    return prepare(cleanse.latest_version(conformed))


def silver_from_tables(general: DataFrame | None, research: DataFrame | None, mapping=LANDED_COLUMNS) -> DataFrame:
    return build_silver(conformed_payments(general, research, mapping))


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver over the landed payment tables of ``source_dir``."""
    general, research = present_payments(spark, source_dir)
    return silver_from_tables(general, research)


# ---- one job per step, over the landed tables -------------------------------------


def conform_general(spark: SparkSession, source_dir: str) -> DataFrame:
    """General-payment rows on the payment grain, values unchanged."""
    return conform_general_rows(read_table(spark, source_dir, GENERAL_PAYMENTS))


def conform_research(spark: SparkSession, source_dir: str) -> DataFrame:
    """Research-payment rows on the payment grain, values unchanged."""
    return conform_research_rows(read_table(spark, source_dir, RESEARCH_PAYMENTS))


def union_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed general and research rows stacked by column name (bag union)."""
    general, research = present_payments(spark, source_dir)
    return conformed_payments(general, research)


def clean_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine descriptive columns of the payment set, trimmed, blanks as NULL."""
    cleaned = union_sources(spark, source_dir).transform(cleanse.clean_strings)
    return cleaned.select("payment_id", "payment_category", "_ingest_timestamp", *cleanse.CLEANED_COLUMNS)


def cast_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment set typed: exact decimal amount, integer count and year, real dates."""
    typed = union_sources(spark, source_dir).transform(cleanse.cast_types)
    return typed.select(
        "payment_id",
        "payment_category",
        "_ingest_timestamp",
        "program_year",
        "number_of_payments",
        "amount_usd",
        "payment_date",
    )


def recipient_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One recipient key per payment row, with the fixed fallback order."""
    keyed = union_sources(spark, source_dir).transform(cleanse.add_recipient_key)
    return keyed.select("payment_id", "payment_category", "_ingest_timestamp", "recipient_key")


def company_name_norm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct cleaned manufacturer name with its normalised grouping key."""
    names = (
        union_sources(spark, source_dir)
        .select(cleanse.clean_text_column("manufacturer_name"))
        .where(F.col("manufacturer_name").isNotNull())
        .distinct()
    )
    return names.select("manufacturer_name", name_norm_expr("manufacturer_name").alias("manufacturer_name_norm"))


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version per payment id over the raw conformed rows (year typed)."""
    current = cleanse.latest_version(union_sources(spark, source_dir))
    return current.withColumn("program_year", parse_int("program_year")).select(
        "payment_id",
        "payment_category",
        "change_type",
        "_ingest_timestamp",
        "_ingest_run_id",
        "program_year",
        "amount_usd",
    )


def silver_payments_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver: one typed, cleaned row per payment id whose latest version is not a deletion."""
    return silver(spark, source_dir)
