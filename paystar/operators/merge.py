"""Which payments of a new load are newer than those already known.

Beside Silver, a narrow table remembers for every payment id what its current version was
ranked by, deletions included. So a load meets a few columns instead of all of Silver, and an
older version that arrives late can't revive a deleted payment. Choosing the newest version is an
arg-max under a total order: merging loads in any order and grouping gives the same payments
as ranking all rows at once, and merging a load twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.operators.cleanse import RANK_COLUMNS, latest_version

KEY = "payment_id"

#: The columns of the table of versions, which is partitioned by the last one.
PARTITION = "year"
VERSION_COLUMNS = (KEY, *RANK_COLUMNS, PARTITION)


#: The key as a text that is never NULL. Ranking and joining by it takes one shuffle, not one each.
_JOINED = "_v_key"


def _with_joined(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_JOINED, F.coalesce(F.concat(F.lit("="), KEY), F.lit("")))


def ranked(rows: DataFrame) -> DataFrame:
    """The current version of each payment in conformed ``rows``, deletions included, with what it was
    ranked by and its partition: the program year, or ``none``."""
    return _ranked(rows).drop(_JOINED)


def _ranked(rows: DataFrame) -> DataFrame:
    newest = latest_version(_with_joined(rows), keep_deletions=True, keep_rank=True, group=_JOINED)
    return newest.withColumn(PARTITION, F.coalesce(F.col("_v_year").cast("string"), F.lit("none")))


def _known(versions: DataFrame) -> DataFrame:
    return _with_joined(versions).select(_JOINED, F.struct(*VERSION_COLUMNS).alias("known"))


def _is_newer() -> Column:
    """Whether a version outranks the ``known`` one."""
    own = F.struct("_ingest_timestamp", "_v_year", "_is_deletion")
    known = F.struct("known._ingest_timestamp", "known._v_year", "known._is_deletion")
    return (own > known) | (own.eqNullSafe(known) & (F.col("_v_digest") < F.col("known._v_digest")))


def newer_versions(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """The :func:`ranked` versions of ``batch`` that are newer than those in ``versions`` or of payments not
    seen yet, each with the ``known`` version that it replaces (NULL if none)."""
    joined = _ranked(batch).join(_known(versions), _JOINED, "left").drop(_JOINED)
    return joined.where(F.col("known").isNull() | _is_newer())


def changed_versions(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """The :func:`ranked` versions of ``rows`` where they differ from those in ``versions``, each with the
    ``known`` one. Where only one side has the payment, the other side's columns are NULL."""
    joined = _ranked(rows).join(_known(versions), _JOINED, "full").drop(_JOINED)
    return joined.where(~F.struct(*RANK_COLUMNS).eqNullSafe(F.struct(*(F.col(f"known.{c}") for c in RANK_COLUMNS))))


def merge_counts(newer: DataFrame) -> dict[str, int]:
    """Payments that :func:`newer_versions` add to Silver, change in it and take from it."""
    live, was_live = ~F.col("_is_deletion"), F.coalesce(~F.col("known._is_deletion"), F.lit(False))
    cases = {"inserted": live & ~was_live, "updated": live & was_live, "deleted": ~live & was_live}
    return newer.agg(*(F.count_if(c).alias(name) for name, c in cases.items())).first().asDict()
