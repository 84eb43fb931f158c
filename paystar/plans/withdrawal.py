"""Taking one faulty load back out of Bronze, Silver and Gold.

Payments that the load restated fall back to the version before it, payments that it deleted
come back, and payments that only it reported go. Versions of later loads stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.conform import EXTRACT_COLUMNS, LANDED_COLUMNS
from paystar.operators.quality import Expectation
from paystar.plans.incremental import realign_silver, start_silver
from paystar.plans.quality_jobs import CLOCK
from paystar.plans.refresh import BRONZE, Locations
from paystar.plans.silver import conformed_payments
from paystar.plans.star_build import build_and_publish_gold
from paystar.sources import tables
from paystar.sources.catalog import present_payments
from paystar.sources.scratch import fresh_dir

#: The load that :func:`load_withdrawal` takes back unless told otherwise.
FAULTY_LOAD = "run-20251222-0315"


def withdraw_load(
    spark: SparkSession, loc: Locations, run_id: str, clock: dt.datetime,
    mapping: Mapping[str, str] = EXTRACT_COLUMNS, checks: Sequence[Expectation] = (), fail_on_error: bool = True,
) -> DataFrame:
    """Remove the load ``run_id`` (exact text) from every layer; returns its effects.

    One row per payment: ``payment_id``, ``effect`` (``removed``, ``revived`` or ``restored`` to an
    earlier load), ``old_loaded_at`` and ``new_loaded_at``. Bronze tables have one partition column; only
    partitions with rows of the load are rewritten, and only payments that the load reported are ranked again.
    The rows leave Bronze last, so a withdrawal that was stopped can be repeated. Silver needs the table
    of versions that :func:`start_silver` keeps. ``checks`` gate the new fact, under the id of the
    withdrawn load; what the quality log has stays.
    """
    paths = [loc.bronze(table) for table, _ in BRONZE.values()]
    bronze = [tables.read_table(spark, p) if tables.table_exists(spark, p) else None for p in paths]
    conformed = conformed_payments(*bronze, mapping)
    of_load = F.col("_ingest_run_id").eqNullSafe(F.lit(run_id))
    ids = conformed.where(of_load).select("payment_id")
    found = not ids.isEmpty()
    changes = realign_silver(spark, loc.silver, conformed.where(~of_load), ids)
    if found:
        silver = tables.read_table(spark, loc.silver)
        build_and_publish_gold(silver, loc.gold, checks, loc.quality_log, run_id, clock, fail_on_error=fail_on_error)
        for path, rows in zip(paths, bronze, strict=True):
            if rows is not None:
                tables.delete_rows(spark, path, F.col(mapping["_ingest_run_id"]) == run_id)
    old, new = F.col("old_loaded_at"), F.col("new_loaded_at")
    effect = F.when(new.isNull() & old.isNotNull(), "removed").when(old.isNull() & new.isNotNull(), "revived").when(old != new, "restored")
    return changes.select("payment_id", effect.alias("effect"), old, new).where(F.col("effect").isNotNull())


def load_landed(spark: SparkSession, source_dir: str, loc: Locations) -> None:
    """Store the landed payments as Bronze tables with a partition per load, and Silver over them."""
    bronze = []
    for (table, _), rows in zip(BRONZE.values(), present_payments(spark, source_dir), strict=True):
        if rows is not None:
            tables.write_table(rows, loc.bronze(table), partition_by=[LANDED_COLUMNS["_ingest_run_id"]])
        bronze.append(None if rows is None else tables.read_table(spark, loc.bronze(table)))
    start_silver(conformed_payments(*bronze), loc.silver)


def load_withdrawal(spark: SparkSession, source_dir: str, run_id: str = FAULTY_LOAD) -> DataFrame:
    """What taking back the load ``run_id`` changes in the payments that are current now."""
    loc = Locations(landing=source_dir, warehouse=fresh_dir(spark, "warehouse"))
    load_landed(spark, source_dir, loc)
    return withdraw_load(spark, loc, run_id, CLOCK, LANDED_COLUMNS)
