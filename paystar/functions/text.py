"""Text expressions: padding, blank ids and manufacturer-name normalisation.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-entity suffixes stripped from upper-cased manufacturer names, as regular
# expressions, tried once each in this order. Each is preceded by an optional comma and
# white space and anchored at the very end of the text.
LEGAL_SUFFIXES: tuple[str, ...] = (
    r"LLC",
    r"INC\.?",
    r"L\.?P\.?",
    r"CORP(ORATION)?",
    r"CO\.?",
    r"LTD\.?",
    r"U\.?S\.?A?\.?",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading/trailing U+0020 spaces; an empty result becomes NULL.

    Tabs, no-break spaces and inner spaces are kept (Spark's ``trim`` removes spaces only).
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def id_present(c: str | Column) -> Column:
    """True when an identifier is not NULL and holds a character other than a space."""
    return F.coalesce(_col(c).rlike("[^ ]"), F.lit(False))


def company_name_norm(c: str | Column, suffixes: tuple[str, ...] = LEGAL_SUFFIXES) -> Column:
    """Grouping key for a reported manufacturer name.

    Upper-case, trim spaces, remove each suffix once in order when it ends the text,
    then trim again. One ordered pass: ``LLC.`` and ``Corp.`` survive and
    ``Co., Ltd.`` leaves ``CO.``. NULL stays NULL.
    """
    out = F.trim(F.upper(_col(c)))
    for suffix in suffixes:
        # \z is the absolute end of the text (Java's $ would also match before a final newline).
        out = F.regexp_replace(out, r",?\s+(?:" + suffix + r")\z", "")
    return F.trim(out)


def peer_match_key(c: str | Column) -> Column:
    """Case- and padding-insensitive form used to match names against a peer list."""
    return F.upper(F.trim(_col(c)))
