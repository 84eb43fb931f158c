"""Oracle SQL (DuckDB dialect) stating what the quality jobs return.

The suites are spelled out check by check as declared in the expectations table.
"""

from __future__ import annotations

from paystar.plans.gold_sql import FACT_PAYMENT_SQL
from paystar.plans.silver_sql import SILVER_PAYMENTS_SQL

_CLOCK = "TIMESTAMP '2026-01-01 00:00:00'"


def _row(pipeline: str, check_type: str, columns: str, severity: str, observed: str, passed: str, detail: str) -> str:
    return (
        f"SELECT 'manual-run' AS run_id, '{pipeline}' AS pipeline, '{check_type}' AS check_type, "
        f"'{columns}' AS columns, '{severity}' AS severity, {passed} AS passed, CAST(o AS BIGINT) AS observed, "
        f"{detail} AS detail, {_CLOCK} AS checked_at FROM (SELECT {observed} AS o)"
    )


def _not_null(pipeline, table, cols, severity):
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    text = ",".join(cols)
    return _row(pipeline, "not_null", text, severity, f"(SELECT count(*) FILTER (WHERE {cond}) FROM {table})",
                "o = 0", f"'found ' || o || ', expected no row lacking a value in {text}'")


def _unique(pipeline, table, cols, severity):
    text = ",".join(cols)
    keys = ", ".join(cols)
    return _row(pipeline, "unique", text, severity,
                f"(SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) FROM {table})",
                "o = 0", f"'found ' || o || ', expected no second row for the same {text}'")


def _row_count_min(pipeline, table, check_no, severity):
    minimum = f"(SELECT min(min_value) FROM expectations WHERE suite = '{pipeline}' AND check_no = {check_no})"
    return _row(pipeline, "row_count_min", "-", severity, f"(SELECT count(*) FROM {table})",
                f"coalesce(o >= {minimum}, false)",
                f"'found ' || o || ', expected ' || coalesce('at least ' || {minimum} || ' rows', 'a minimum, which is unset')")


def _accepted(pipeline, table, col, values, severity):
    allowed = ", ".join(f"'{v}'" for v in values)
    return _row(pipeline, "accepted_values", col, severity,
                f"(SELECT count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed})) FROM {table})",
                "o = 0", f"'found ' || o || ', expected no unlisted {col}'")


def _non_negative(pipeline, table, col, severity):
    return _row(pipeline, "non_negative", col, severity, f"(SELECT count(*) FILTER (WHERE {col} < 0) FROM {table})",
                "o = 0", f"'found ' || o || ', expected no {col} below zero'")


def _single(sql: str) -> str:
    return f"SELECT check_type, columns, passed, observed FROM ({sql})"


DQ_NOT_NULL_SQL = _single(_not_null("", "general_payments", ["program_year", "total_amount_usd"], "error"))
DQ_UNIQUE_SQL = _single(_unique("", "general_payments", ["record_id"], "error"))
DQ_ROW_COUNT_MIN_SQL = (
    "SELECT 'row_count_min' AS check_type, '-' AS columns, count(*) >= 1000 AS passed, count(*) AS observed "
    "FROM research_payments"
)
DQ_ACCEPTED_VALUES_SQL = _single(
    _accepted("", "general_payments", "change_type", ["NEW", "CHANGED", "UNCHANGED", "DELETE"], "error")
)
DQ_NON_NEGATIVE_SQL = f"WITH silver AS ({SILVER_PAYMENTS_SQL}) " + _single(
    _non_negative("", "silver", "amount_usd", "error")
)

_BRONZE_GENERAL = [
    _not_null("bronze_general", "general_payments", ["record_id"], "error"),
    _unique("bronze_general", "general_payments", ["record_id"], "error"),
    _row_count_min("bronze_general", "general_payments", 3, "error"),
    _not_null("bronze_general", "general_payments", ["program_year", "total_amount_usd"], "warn"),
]
_BRONZE_GENERAL_PEER = [
    _accepted("bronze_general_peer", "general_payments", "manufacturer_name", ["Aldervane Therapeutics USA, LLC"], "warn"),
]
_BRONZE_RESEARCH = [
    _not_null("bronze_research", "research_payments", ["record_id"], "error"),
    _unique("bronze_research", "research_payments", ["record_id"], "error"),
    _row_count_min("bronze_research", "research_payments", 3, "error"),
]
_SILVER = [
    _unique("silver", "silver", ["payment_id"], "error"),
    _not_null("silver", "silver", ["payment_id", "recipient_key", "manufacturer_name_norm"], "error"),
    _non_negative("silver", "silver", "amount_usd", "warn"),
    _accepted("silver", "silver", "payment_category", ["GENERAL", "RESEARCH"], "error"),
    _not_null("silver", "silver", ["payment_date"], "warn"),
    _row_count_min("silver", "silver", 6, "error"),
]
_GOLD = [
    _not_null("gold_fact", "fact", ["payment_id", "recipient_sk", "manufacturer_sk", "date_sk"], "error"),
    _unique("gold_fact", "fact", ["payment_id"], "error"),
    _row_count_min("gold_fact", "fact", 3, "error"),
]

DQ_SUITE_SQL = " UNION ALL ".join(_BRONZE_GENERAL + _BRONZE_GENERAL_PEER)
BRONZE_GATE_SQL = " UNION ALL ".join(_BRONZE_GENERAL + _BRONZE_RESEARCH)
SILVER_GATE_SQL = f"WITH silver AS ({SILVER_PAYMENTS_SQL}) " + " UNION ALL ".join(_SILVER)
GOLD_GATE_SQL = f"WITH fact AS ({FACT_PAYMENT_SQL}) " + " UNION ALL ".join(_GOLD)
DQ_LOG_SQL = (
    f"SELECT 'R1' AS run_id, * EXCLUDE (run_id) FROM ({DQ_SUITE_SQL}) "
    f"UNION ALL SELECT 'R2' AS run_id, * EXCLUDE (run_id) FROM ({DQ_SUITE_SQL})"
)
DQ_GATE_SQL = (
    "SELECT count(*) AS checks, count(*) FILTER (WHERE passed) AS passed_checks, "
    "CAST(count(*) FILTER (WHERE passed) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) || ' checks passed' AS summary, "
    "coalesce(list_sort(list(pipeline || ':' || check_type || ':' || columns) FILTER (WHERE NOT passed AND severity = 'error')), []) AS failed_errors, "
    "coalesce(list_sort(list(pipeline || ':' || check_type || ':' || columns) FILTER (WHERE NOT passed AND severity = 'warn')), []) AS failed_warnings, "
    "count(*) FILTER (WHERE NOT passed AND severity = 'error') > 0 AS raises "
    f"FROM ({BRONZE_GATE_SQL})"
)
