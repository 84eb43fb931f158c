"""Parsers and name normalisation against plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystar.functions import company_name_norm, parse_amount, parse_int, parse_mdy_date
from paystar.functions.text import LEGAL_SUFFIXES

SPACE = " \t\n\x0b\f\r"
pieces = st.sampled_from(["", " ", "  ", "\t", "-", "+", "0", "7", "12", "2024", "99999999999", ".", ".5", ",", "1,2", "n/a", "e3"])
numberish = st.lists(pieces, min_size=0, max_size=5).map("".join)
dateish = st.builds(
    lambda m, d, y, sep: f"{m}{sep}{d}{sep}{y}",
    st.sampled_from(["01", "1", "02", "12", "13", "00"]),
    st.sampled_from(["05", "5", "29", "30", "31", "00"]),
    st.sampled_from(["2024", "2023", "0024", "24", "12345"]),
    st.sampled_from(["/", "-", "/"]),
)
words = st.sampled_from(["Acme", "acme", "Borealis", "Pharma", "Co", "Ltd", "LLC", "Inc", "Corp", "USA", "U.S.", "L.P.", "Corporation", "Émile", "é"])
seps = st.sampled_from([" ", "  ", ", ", ",", "\t", ". ", ""])
names = st.lists(st.tuples(words, seps), min_size=0, max_size=5).map(lambda xs: "".join(w + s for w, s in xs))


def py_int(s):
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", s, re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_amount(s):
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(?:\.[0-9]+)?)[ \t\n\x0b\f\r]*", s, re.ASCII)
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def py_date(s):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def py_norm(s):
    out = s.upper().strip(" ")
    for suffix in LEGAL_SUFFIXES:
        out = re.sub(r",?\s+(?:" + suffix + r")\Z", "", out, count=1, flags=re.ASCII)
    return out.strip(" ")


def _spark(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in df.select("i", fn(F.col("x"))).orderBy("i").collect()]


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(numberish, min_size=40, max_size=60))
def test_parse_int_matches_python(spark, values):
    assert _spark(spark, parse_int, values) == [py_int(v) for v in values]


@SETTINGS
@given(st.lists(numberish, min_size=40, max_size=60))
def test_parse_amount_matches_python(spark, values):
    assert _spark(spark, parse_amount, values) == [py_amount(v) for v in values]


@SETTINGS
@given(st.lists(dateish, min_size=40, max_size=60))
def test_parse_date_matches_python(spark, values):
    assert _spark(spark, parse_mdy_date, values) == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(names, min_size=40, max_size=60))
def test_company_name_norm_matches_python(spark, values):
    assert _spark(spark, company_name_norm, values) == [py_norm(v) for v in values]


def _brute_force_latest(rows):
    """Newest load, then greatest parsed year (NULL last), deletion first, then the least
    digest of the remaining fields; dropped when the winner is a deletion."""
    def year(r):
        return py_int(r[2]) if r[2] is not None else None

    def key(r):
        ts, y = r[3], year(r)
        deletion = (r[1] or "").upper() == "DELETE"
        fields = "\x1f".join("\x01" if x is None else x for x in (r[1], r[2], r[4]))
        rest = hashlib.md5(fields.encode()).hexdigest()
        return ((-ts.timestamp()), (y is None, -(y or 0)), not deletion, rest)

    out = {}
    for r in rows:
        if r[0] not in out or key(r) < key(out[r[0]]):
            out[r[0]] = r
    return sorted((r[0], r[4]) for r in out.values() if (r[1] or "").upper() != "DELETE")


versions = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.sampled_from(["NEW", "CHANGED", "DELETE", "delete", " DELETE", None]),
    st.sampled_from(["2023", "2024", " 2024", "x", None]),
    st.sampled_from([dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)]),
    st.sampled_from(["1.00", "2.00", None]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(versions, min_size=1, max_size=30))
def test_latest_version_matches_brute_force(spark, rows):
    from paystar.operators.cleanse import latest_version

    schema = "payment_id string, change_type string, program_year string, _ingest_timestamp timestamp_ntz, amount_usd string"
    got = latest_version(spark.createDataFrame(rows, schema)).select("payment_id", "amount_usd").collect()
    assert sorted((r[0], r[1]) for r in got) == _brute_force_latest(rows)
