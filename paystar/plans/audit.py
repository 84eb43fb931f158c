"""Audit jobs over the landed payment tables; see :mod:`paystar.operators.audit`."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.parse import parse_amount, parse_int, parse_mdy_date
from paystar.operators import audit, cleanse
from paystar.operators.conform import GENERAL_LITERALS, LANDED_COLUMNS, conform, conform_research, union_sources
from paystar.operators.dimensional import RECIPIENT_ATTRIBUTES
from paystar.operators.prefilter import split_possible
from paystar.operators.ranking import same_group
from paystar.plans import silver as silver_jobs
from paystar.plans.entities import recipient_entity_resolution
from paystar.plans.gold import silver_once
from paystar.plans.incremental import CUTOFF
from paystar.sources import tables
from paystar.sources.catalog import GENERAL_PAYMENTS, RESEARCH_PAYMENTS, read_payments
from paystar.sources.scratch import fresh_dir, materialize


def fact_risk_score(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Risk rules met by every current payment, written as a fact table of its own at ``location``."""
    location = location or fresh_dir(spark, "fact-risk-score")
    tables.write_table(audit.risk_scores(silver_once(spark, source_dir, "payment_id", "nature_of_payment", "amount_usd", "payment_date")), location)
    return tables.read_table(spark, location)


def suspected_duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments probably reported twice under different ids."""
    return audit.suspected_duplicates(silver_jobs.silver(spark, source_dir))


def refresh_change_report(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """What the loads from ``cutoff`` on changed in Silver. Only payments that these loads carry are
    ranked and compared; all others are as they were."""
    conformed = silver_jobs.conformed_payments(*read_payments(spark, source_dir))
    is_new = F.col("_ingest_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    carried = materialize(conformed.where(is_new).select("payment_id").distinct(), "carried")
    possible, _ = split_possible(conformed, carried, ["payment_id"])
    rows = materialize(possible.join(carried, same_group(possible, carried, ["payment_id"]), "left_semi"), "restated")
    return audit.changes(silver_jobs.build_silver(rows.where(~is_new)), silver_jobs.build_silver(rows))


def unknown_recipient_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments without a recipient id, matched to a known recipient by name and state."""
    named = silver_once(spark, source_dir, "payment_id", "recipient_key", "recipient_first_name", "recipient_last_name", "recipient_state")
    return audit.match_unknown_recipients(named, recipient_entity_resolution(spark, source_dir))


def recipient_peer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each recipient received per program year beside its peers of the same specialty."""
    columns = ["payment_id", "payment_date", "program_year", "amount_usd", "recipient_key", *RECIPIENT_ATTRIBUTES.values()]
    return audit.peer_comparison(silver_once(spark, source_dir, *columns))


def payment_source_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source files behind each current payment, and the columns in which they disagree.

    A payment's sources are all rows of its id, load time and program year, one of which Silver shows.
    Only payments with several sources have their rows cleaned and compared.
    """
    general, research = read_payments(spark, source_dir)
    carried = [F.col("ingest_source_file")]
    rows = union_sources([conform(general, LANDED_COLUMNS, GENERAL_LITERALS, carry=carried), conform_research(research, carry=carried)])
    keys = ["payment_id", "_ingest_timestamp", "program_year"]
    current = materialize(silver_jobs.silver(spark, source_dir).select(*keys), "current")
    typed = rows.select(*keys[:2], parse_int("program_year").alias("program_year"), "ingest_source_file")
    sources = typed.join(current, same_group(typed, current, keys), "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("source_rows"), F.array_sort(F.collect_set("ingest_source_file")).alias("source_files")
    )
    sources = materialize(sources, "sources")
    several = sources.where(F.col("source_rows") > 1).select(*keys)
    possible, _ = split_possible(rows, several, keys[:2])
    prepared = cleanse.prepare_payments(possible)
    prepared = prepared.join(several, same_group(prepared, several, keys), "left_semi")
    compared = sorted(c for c in prepared.columns if c not in (*keys, "ingest_source_file"))
    some_null = [F.count(c).between(1, F.count(F.lit(1)) - 1) for c in compared]
    differs = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) | missing for c, missing in zip(compared, some_null, strict=True)]
    conflicts = prepared.groupBy(*keys).agg(
        F.array_compact(F.array(*(F.when(d, F.lit(c)) for c, d in zip(compared, differs, strict=True)))).alias("found")
    ).where(F.size("found") > 0)
    return sources.join(conflicts, same_group(sources, conflicts, keys), "left").select(
        sources["payment_id"], "source_rows", "source_files", F.coalesce("found", F.array().cast("array<string>")).alias("conflicting_columns")
    )


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the texts of every source column look like: how many are missing, how many differ, how
    long they are, and how many read as whole numbers, amounts or dates.

    Equal texts are counted before they are parsed, and all columns of a table in one pass.
    """
    return reduce(DataFrame.unionByName, (profile(t, n) for t, n in zip(read_payments(spark, source_dir), (GENERAL_PAYMENTS, RESEARCH_PAYMENTS), strict=True)))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table`` that a source reported, named after the table ``name``."""
    columns = [c for c in table.columns if c not in ("ingest_timestamp", "ingest_source_file", "ingest_run_id")]
    values = table.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))).alias("v"))
    texts = values.select("v.*").withColumn("value", F.when(F.trim("value") != "", F.col("value"))).groupBy("column_name", "value").count()

    def where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    found = texts.groupBy("column_name").agg(
        F.sum("count").alias("rows"), where(F.col("value").isNull()).alias("missing"), F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"), where(parse_int("value").isNotNull()).alias("integers"),
        where(parse_amount("value").isNotNull()).alias("amounts"), where(parse_mdy_date("value").isNotNull()).alias("dates"),
    )
    # An empty table has no values, but its columns have a row all the same.
    all_columns = table.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return all_columns.join(found, "column_name", "left").na.fill(0, [c for c in found.columns[1:] if c != "max_length"]).select(F.lit(name).alias("table_name"), *found.columns)
