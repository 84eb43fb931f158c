"""Oracle SQL (DuckDB dialect) stating what the Silver jobs return.

Each constant is a complete query over the landed tables registered as views under
their names; the test suite compares the Spark jobs with them.
"""

from __future__ import annotations

from paystar.functions.text import LEGAL_SUFFIXES
from paystar.operators.cleanse import CLEANED_COLUMNS
from paystar.operators.conform import LANDED_COLUMNS, PAYMENT_COLUMNS


def _conform_select(table: str, literals: dict[str, str]) -> str:
    parts = []
    for name in PAYMENT_COLUMNS:
        if name in literals:
            parts.append(f"'{literals[name]}' AS {name}")
        else:
            parts.append(f"{LANDED_COLUMNS[name]} AS {name}")
    return f"SELECT {', '.join(parts)} FROM {table}"


CONFORM_GENERAL_SQL = _conform_select("general_payments", {"payment_category": "GENERAL"})
CONFORM_RESEARCH_SQL = _conform_select(
    "research_payments",
    {"payment_category": "RESEARCH", "number_of_payments": "1", "nature_of_payment": "Research"},
)
UNION_SOURCES_SQL = f"{CONFORM_GENERAL_SQL} UNION ALL {CONFORM_RESEARCH_SQL}"

_INT = r"'^\s*([+-]?[0-9]+)\s*$'"
_AMOUNT = r"'^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$'"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_INT}) THEN TRY_CAST(regexp_extract({c}, {_INT}, 1) AS INTEGER) END"


def _amount(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_AMOUNT}) THEN TRY_CAST(regexp_extract({c}, {_AMOUNT}, 1) AS DECIMAL(18,2)) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"


def _present(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '[^ ]'), false)"


def _norm(c: str) -> str:
    out = f"trim(upper({c}), ' ')"
    for suffix in LEGAL_SUFFIXES:
        out = f"regexp_replace({out}, ',?\\s+(?:{suffix})$', '')"
    return f"trim({out}, ' ')"


_CLEAN = {c: f"nullif(trim({c}, ' '), '')" for c in CLEANED_COLUMNS}

CLEAN_STRINGS_SQL = (
    "SELECT payment_id, payment_category, _ingest_timestamp, "
    + ", ".join(f"{_CLEAN[c]} AS {c}" for c in CLEANED_COLUMNS)
    + f" FROM ({UNION_SOURCES_SQL})"
)

CAST_TYPES_SQL = (
    "SELECT payment_id, payment_category, _ingest_timestamp, "
    f"{_int('program_year')} AS program_year, {_int('number_of_payments')} AS number_of_payments, "
    f"{_amount('amount_usd')} AS amount_usd, {_date('payment_date')} AS payment_date "
    f"FROM ({UNION_SOURCES_SQL})"
)

_RECIPIENT_KEY = (
    f"CASE WHEN {_present('recipient_profile_id')} THEN 'PHYS:' || recipient_profile_id "
    f"WHEN {_present('teaching_hospital_id')} THEN 'HOSP:' || teaching_hospital_id "
    f"WHEN {_present('recipient_npi')} THEN 'NPI:' || recipient_npi ELSE 'UNKNOWN' END"
)

RECIPIENT_KEY_SQL = (
    f"SELECT payment_id, payment_category, _ingest_timestamp, {_RECIPIENT_KEY} AS recipient_key "
    f"FROM ({UNION_SOURCES_SQL})"
)

COMPANY_NAME_NORM_SQL = (
    f"SELECT manufacturer_name, {_norm('manufacturer_name')} AS manufacturer_name_norm FROM ("
    f"SELECT DISTINCT {_CLEAN['manufacturer_name']} AS manufacturer_name FROM ({UNION_SOURCES_SQL})) "
    "WHERE manufacturer_name IS NOT NULL"
)

_TYPED = {
    "program_year": _int("program_year"),
    "payment_date": _date("payment_date"),
    "amount_usd": _amount("amount_usd"),
    "number_of_payments": _int("number_of_payments"),
}
_KEYED_COLUMNS = list(PAYMENT_COLUMNS) + ["recipient_key", "manufacturer_name_norm"]


def _prepared(from_sql: str) -> str:
    """Cleaned, typed and keyed payment rows of a conformed frame."""
    return (
        "SELECT "
        + ", ".join(f"{_TYPED.get(c) or _CLEAN.get(c) or c} AS {c}" for c in PAYMENT_COLUMNS)
        + f", {_RECIPIENT_KEY} AS recipient_key, {_norm(_CLEAN['manufacturer_name'])} AS manufacturer_name_norm"
        + f" FROM ({from_sql})"
    )


def _latest(frame_sql: str, columns: list[str], keep_deletions: bool = False, carried: tuple[str, ...] = ()) -> str:
    """Current version per payment id of raw conformed rows (year parsed only to order them)."""
    skip = {"payment_id", "_ingest_timestamp"}
    texts = ", ".join(f"coalesce({c}, chr(1))" for c in columns if c not in skip)
    tiebreak = ", ".join([f"md5(concat_ws(chr(31), {texts}))", *(f"{c} ASC NULLS FIRST" for c in carried)])
    deletion = "upper(coalesce(change_type, '')) = 'DELETE'"
    ranked = (
        f"SELECT *, {deletion} AS _is_deletion, row_number() OVER (PARTITION BY payment_id ORDER BY "
        f"_ingest_timestamp DESC NULLS LAST, {_int('program_year')} DESC NULLS LAST, {deletion} DESC, {tiebreak}) AS _rn "
        f"FROM ({frame_sql})"
    )
    where = "_rn = 1" if keep_deletions else "_rn = 1 AND NOT _is_deletion"
    return f"SELECT {', '.join(list(columns) + list(carried))} FROM ({ranked}) WHERE {where}"


LATEST_VERSION_SQL = (
    "SELECT payment_id, payment_category, change_type, _ingest_timestamp, _ingest_run_id, "
    f"{_int('program_year')} AS program_year, amount_usd FROM ("
    + _latest(UNION_SOURCES_SQL, list(PAYMENT_COLUMNS))
    + ")"
)

SILVER_PAYMENTS_SQL = _prepared(_latest(UNION_SOURCES_SQL, list(PAYMENT_COLUMNS)))

_STUDY = ("name_of_study", "clinical_trial_id", "expenditure_category")
_GENERAL_WITH_STUDY = CONFORM_GENERAL_SQL.replace(
    " FROM general_payments", ", " + ", ".join(f"NULL AS {c}" for c in _STUDY) + " FROM general_payments"
)
_RESEARCH_WITH_STUDY = CONFORM_RESEARCH_SQL.replace(
    " FROM research_payments", ", " + ", ".join(_STUDY) + " FROM research_payments"
)

RESEARCH_STUDY_SATELLITE_SQL = (
    "SELECT payment_id, " + ", ".join(_STUDY) + " FROM ("
    + _latest(f"{_GENERAL_WITH_STUDY} UNION ALL {_RESEARCH_WITH_STUDY}", list(PAYMENT_COLUMNS), carried=_STUDY)
    + ") WHERE payment_category = 'RESEARCH'"
)


def with_silver(select_sql: str) -> str:
    """A query over ``silver`` (the Silver payments) as a CTE."""
    return f"WITH silver AS ({SILVER_PAYMENTS_SQL}) {select_sql}"
