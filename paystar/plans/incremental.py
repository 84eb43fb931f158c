"""Incremental Silver: apply a new load's versions to the stored Silver table in place.

Silver is a typed table partitioned by program year, with a narrow table of versions beside it
(see :mod:`paystar.operators.merge`). An upsert rewrites only the partitions of both that gain, lose
or change a row.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.cleanse import RANK_COLUMNS, prepare_payments
from paystar.operators.merge import KEY, PARTITION, VERSION_COLUMNS, changed_versions, merge_counts, newer_versions, ranked
from paystar.operators.prefilter import split_possible
from paystar.operators.ranking import same_group
from paystar.plans.silver import conformed_payments
from paystar.sources import tables
from paystar.sources.catalog import read_payments
from paystar.sources.scratch import fresh_dir, materialize, work_folder

log = logging.getLogger(__name__)
CUTOFF = dt.datetime(2026, 1, 1, 0, 0, 0)


def versions_path(silver_path: str) -> str:
    """Where the versions behind a Silver table are kept."""
    return f"{silver_path.rstrip('/')}_versions"


def _silver_rows(versions: DataFrame) -> DataFrame:
    """Silver's rows of ranked versions: live payments, cleaned, typed and keyed."""
    extra = [c for c in (*RANK_COLUMNS, PARTITION, "known") if c != "_ingest_timestamp"]
    return prepare_payments(versions.where(~F.col("_is_deletion")).drop(*extra))


def start_silver(conformed: DataFrame, silver_path: str) -> None:
    """Write the first Silver table and its versions. The versions come last: once they are
    there, the load is complete."""
    with work_folder(conformed.sparkSession, "first-versions") as work:
        newest = work.store(ranked(conformed))
        tables.write_table(_silver_rows(newest), silver_path, partition_by=["program_year"])
        tables.write_table(newest.select(*VERSION_COLUMNS), versions_path(silver_path), partition_by=[PARTITION])


def _replace_versions(spark: SparkSession, silver_path: str, versions: DataFrame, changed: DataFrame) -> None:
    """Put ranked versions in the place of the ``known`` ones beside them, in Silver and among its
    ``versions``. A payment with nothing but a known version goes."""
    touched = changed.select(F.explode(F.array_compact(F.array(PARTITION, f"known.{PARTITION}")))).distinct()
    years = sorted(r[0] for r in touched.collect())
    if not years:
        return
    ids = changed.select(F.coalesce(KEY, f"known.{KEY}").alias(KEY))
    current = changed.where(F.col("_is_deletion").isNotNull())

    def kept(table: DataFrame, year: str) -> DataFrame:
        in_years = table.where(F.coalesce(F.col(year).cast("string"), F.lit("none")).isin(years))
        # Most rows of a year stay. They are copied without a shuffle.
        checked, others = split_possible(in_years, ids, [KEY])
        return others.unionByName(checked.join(ids, same_group(checked, ids, [KEY]), "left_anti"))

    # Silver first: if the job fails before the versions are written, the same rows show the
    # same changes again.
    silver = kept(tables.read_table(spark, silver_path), "program_year")
    folders = [tables.NO_VALUE if y == "none" else y for y in years]
    tables.replace_partitions(silver.unionByName(_silver_rows(current)), silver_path, folders)
    rest = kept(versions, PARTITION)
    tables.replace_partitions(rest.unionByName(current.select(*VERSION_COLUMNS)), versions_path(silver_path), years)


def upsert_silver(spark: SparkSession, silver_path: str, batch: DataFrame) -> dict[str, int]:
    """Merge conformed ``batch`` rows into the Silver table; returns the rows inserted, updated and deleted.

    Versions newer than the known ones are found first and written to scratch. Silver is read once, and
    only in the partitions that they touch (none, if the batch was merged before).
    """
    versions = tables.read_table(spark, versions_path(silver_path))
    with work_folder(spark, "newer-versions") as work:
        # Only versions of payments that the batch may carry are shuffled to meet it.
        known, _ = split_possible(versions, batch.select(KEY), [KEY])
        newer = work.store(newer_versions(known, batch))
        counts = merge_counts(newer)
        _replace_versions(spark, silver_path, versions, newer)
    log.info("upsert into %s: %s", silver_path, counts)
    return counts


def realign_silver(spark: SparkSession, silver_path: str, conformed: DataFrame, ids: DataFrame) -> DataFrame:
    """Bring the payments ``ids`` of the Silver table in line with ``conformed``, all rows there are now.

    An upsert only ever meets newer versions. Here rows may also have gone, so that a payment falls
    back to an older version, comes back or disappears. Only the versions of ``ids`` are ranked again.
    Returns ``payment_id`` with ``old_loaded_at`` and ``new_loaded_at`` for each payment whose version
    changed; NULL stands for a payment that is not in Silver.
    """
    versions = tables.read_table(spark, versions_path(silver_path))
    with work_folder(spark, "realigned-versions") as work:
        wanted = work.store(ids.select(KEY).distinct())

        def chosen(rows: DataFrame) -> DataFrame:
            possible, _ = split_possible(rows, wanted, [KEY])
            return possible.join(wanted, same_group(possible, wanted, [KEY]), "left_semi")

        changed = work.store(changed_versions(chosen(versions), chosen(conformed)))
        loaded = [
            F.when(~F.col(f"{of}_is_deletion"), F.col(f"{of}_ingest_timestamp")).alias(name)
            for of, name in (("known.", "old_loaded_at"), ("", "new_loaded_at"))
        ]
        changes = materialize(changed.select(F.coalesce(KEY, f"known.{KEY}").alias(KEY), *loaded), "silver-changes")
        _replace_versions(spark, silver_path, versions, changed)
    return changes


def silver_incremental_merge(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF, silver_path: str | None = None
) -> DataFrame:
    """Silver built from loads before ``cutoff``, then the later loads merged in as an upsert."""
    silver_path = silver_path or fresh_dir(spark, "silver")
    general, research = read_payments(spark, source_dir)
    conformed = conformed_payments(general, research)
    is_new = F.col("_ingest_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    start_silver(conformed.where(~is_new), silver_path)
    upsert_silver(spark, silver_path, conformed.where(is_new))
    return tables.read_table(spark, silver_path)
