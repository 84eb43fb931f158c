"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "~"
KEY_SEPARATOR = "||"


def hash_key(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the key columns cast to text, NULL written as ``~``,
    joined with ``||``. Never NULL; equal inputs give equal keys on every run.

    Dates cast to ``yyyy-MM-dd``. A real ``~`` collides with NULL by design.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def row_digest(*cols: str) -> Column:
    """MD5 of the columns as text, in their order, joined by U+001F; NULL is written as U+0001.
    Rows without these control characters only share a digest if they are equal."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("\x01")) for c in cols]
    return F.md5(F.concat_ws("\x1f", *texts))
