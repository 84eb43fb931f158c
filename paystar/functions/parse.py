"""Strict, non-raising parsers from source text to typed values.

Spark 4 runs with ANSI mode on, where a plain cast of junk text raises. These
parsers validate the text shape first and use ``try_cast`` / ``try_to_date``, so junk
becomes NULL and nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_AMOUNT_TEXT = r"^\s*[+-]?[0-9]+(?:\.[0-9]+)?\s*$"
_MDY_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# The characters \s matches in the shape checks above (ASCII white space).
_WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Optional spaces, optional sign and digits within 32-bit range -> int; else NULL.

    ``'1.0'``, ``'n/a'`` and ``''`` are NULL.
    """
    digits = F.trim(_col(c), F.lit(_WHITE_SPACE))
    return F.when(_col(c).rlike(_INT_TEXT), digits.try_cast("int"))


def parse_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text -> ``decimal(precision, scale)``, rounded half away from zero.

    Values that do not fit (more than ``precision - scale`` integer digits) and any
    other text (thousands separators, ``n/a``) are NULL.
    """
    number = F.trim(_col(c), F.lit(_WHITE_SPACE))
    return F.when(_col(c).rlike(_AMOUNT_TEXT), number.try_cast(f"decimal({precision},{scale})"))


def parse_mdy_date(c: str | Column) -> Column:
    """Exactly ``MM/dd/yyyy`` forming a real calendar date -> date; else NULL.

    ``1/5/2024``, ``2024-01-05`` and ``02/30/2024`` are NULL.
    """
    return F.when(_col(c).rlike(_MDY_TEXT), F.try_to_date(_col(c), "MM/dd/yyyy"))
