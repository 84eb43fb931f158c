"""Oracle SQL (DuckDB dialect) stating what the Gold jobs and star reports return."""

from __future__ import annotations

from paystar.operators.dimensional import HIGH_SCRUTINY_NATURES
from paystar.plans.silver_sql import with_silver


def _sk(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '~')" for c in cols)
    return f"sha256(concat_ws('||', {parts}))"


_HIGH = ", ".join("'" + n.replace("'", "''") + "'" for n in HIGH_SCRUTINY_NATURES)

_DIM_RECIPIENT = (
    f"SELECT {_sk('recipient_key')} AS recipient_sk, recipient_key, recipient_type, recipient_npi, "
    "recipient_first_name AS first_name, recipient_last_name AS last_name, "
    "concat_ws(' ', recipient_first_name, recipient_last_name) AS full_name, "
    "recipient_specialty AS specialty, recipient_city AS city, recipient_state AS state, "
    "teaching_hospital_id, teaching_hospital_name, "
    "CASE WHEN teaching_hospital_id IS NOT NULL THEN 'Teaching Hospital' ELSE 'Individual' END AS recipient_class "
    "FROM (SELECT *, row_number() OVER (PARTITION BY recipient_key ORDER BY payment_date DESC NULLS LAST, "
    "payment_id DESC NULLS LAST) AS _rn FROM silver) WHERE _rn = 1"
)
_DIM_MANUFACTURER = (
    f"SELECT {_sk('manufacturer_name_norm')} AS manufacturer_sk, manufacturer_name_norm AS manufacturer_key, "
    "max(manufacturer_name) AS manufacturer_name, max(manufacturer_id) AS manufacturer_id, "
    "max(manufacturer_state) AS manufacturer_state FROM silver GROUP BY manufacturer_name_norm"
)
_DIM_NATURE = (
    f"SELECT {_sk('nature_of_payment')} AS nature_sk, nature_of_payment, nature_of_payment IN ({_HIGH}) AS is_high_scrutiny "
    "FROM (SELECT DISTINCT nature_of_payment FROM silver WHERE nature_of_payment IS NOT NULL)"
)
_DIM_DATE = (
    f"SELECT {_sk('date')} AS date_sk, date, CAST(year(date) AS INTEGER) AS calendar_year, "
    "CAST(quarter(date) AS INTEGER) AS calendar_quarter, CAST(month(date) AS INTEGER) AS calendar_month, "
    "monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month, "
    "CAST(day(date) AS INTEGER) AS day_of_month, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, "
    "dayname(date) AS day_name, date = last_day(date) AS is_month_end "
    "FROM (SELECT CAST(unnest(generate_series(min(payment_date), max(payment_date), INTERVAL 1 DAY)) AS DATE) AS date "
    "FROM silver HAVING min(payment_date) IS NOT NULL)"
)
_FACT = (
    f"SELECT payment_id, {_sk('recipient_key')} AS recipient_sk, {_sk('manufacturer_name_norm')} AS manufacturer_sk, "
    f"{_sk('nature_of_payment')} AS nature_sk, {_sk('payment_date')} AS date_sk, payment_date, program_year, "
    "payment_category, amount_usd, number_of_payments, form_of_payment, related_product_indicator, "
    "dispute_indicator, delay_in_publication, _ingest_run_id FROM silver"
)

_STAR = (
    f"dim_recipient AS ({_DIM_RECIPIENT}), dim_manufacturer AS ({_DIM_MANUFACTURER}), "
    f"dim_nature AS ({_DIM_NATURE}), dim_date AS ({_DIM_DATE}), fact_payment AS ({_FACT})"
)


def with_star(select_sql: str) -> str:
    """A query over the five star tables as CTEs."""
    return with_silver(f", {_STAR} {select_sql}")


DIM_RECIPIENT_SQL = with_silver(_DIM_RECIPIENT)
DIM_MANUFACTURER_SQL = with_silver(_DIM_MANUFACTURER)
DIM_NATURE_SQL = with_silver(_DIM_NATURE)
DIM_DATE_SQL = with_silver(_DIM_DATE)
FACT_PAYMENT_SQL = with_silver(_FACT)

SURROGATE_KEY_SQL = with_silver(
    f"SELECT manufacturer_name_norm, program_year, {_sk('manufacturer_name_norm')} AS single_sk, "
    f"{_sk('manufacturer_name_norm', 'program_year')} AS pair_sk "
    "FROM (SELECT DISTINCT manufacturer_name_norm, program_year FROM silver)"
)

HIGH_SCRUTINY_SPEND_SQL = with_star(
    "SELECT m.manufacturer_key, f.program_year, count(*) AS payments, "
    "CAST(sum(f.amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "CAST(coalesce(sum(CASE WHEN n.is_high_scrutiny THEN f.amount_usd END), 0) AS DECIMAL(28,2)) AS high_scrutiny_amount "
    "FROM fact_payment f LEFT JOIN dim_manufacturer m ON f.manufacturer_sk = m.manufacturer_sk "
    "LEFT JOIN dim_nature n ON f.nature_sk = n.nature_sk GROUP BY m.manufacturer_key, f.program_year"
)


def _orphans(key: str, dim: str) -> str:
    return (
        f"SELECT '{key}' AS key_column, count(*) AS orphan_rows, count(DISTINCT f.{key}) AS distinct_orphan_keys "
        f"FROM fact_payment f WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})"
    )


FACT_ORPHAN_KEYS_SQL = with_star(
    " UNION ALL ".join(
        _orphans(k, d)
        for k, d in (
            ("recipient_sk", "dim_recipient"),
            ("manufacturer_sk", "dim_manufacturer"),
            ("nature_sk", "dim_nature"),
            ("date_sk", "dim_date"),
        )
    )
)

SPEND_BY_NATURE_MONTH_SQL = with_star(
    "SELECT d.year_month, n.nature_of_payment, bool_or(n.is_high_scrutiny) AS is_high_scrutiny, count(*) AS payments, "
    "CAST(sum(f.amount_usd) AS DECIMAL(28,2)) AS total_amount "
    "FROM fact_payment f LEFT JOIN dim_date d ON f.date_sk = d.date_sk "
    "LEFT JOIN dim_nature n ON f.nature_sk = n.nature_sk GROUP BY d.year_month, n.nature_of_payment"
)

MONTH_END_SPEND_SHARE_SQL = with_star(
    "SELECT manufacturer_key, total_amount, month_end_amount, "
    "CASE WHEN total_amount IS NOT NULL AND total_amount <> 0 THEN CAST(month_end_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS share "
    "FROM (SELECT m.manufacturer_key, CAST(sum(f.amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "CAST(coalesce(sum(CASE WHEN d.is_month_end THEN f.amount_usd END), 0) AS DECIMAL(28,2)) AS month_end_amount "
    "FROM fact_payment f LEFT JOIN dim_date d ON f.date_sk = d.date_sk "
    "LEFT JOIN dim_manufacturer m ON f.manufacturer_sk = m.manufacturer_sk GROUP BY m.manufacturer_key)"
)

GOLD_STAR_BUILD_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
        for t in ("dim_recipient", "dim_manufacturer", "dim_nature", "dim_date", "fact_payment")
    )
)


def _references_sql() -> str:
    """Keys of the fact that are in no dimension of the loads before 2026."""
    from paystar.operators.conform import PAYMENT_COLUMNS
    from paystar.plans.silver_sql import UNION_SOURCES_SQL, _latest, _prepared

    earlier = _prepared(_latest(f"SELECT * FROM ({UNION_SOURCES_SQL}) WHERE _ingest_timestamp < TIMESTAMP '2026-01-01'", list(PAYMENT_COLUMNS)))
    dimensions = {"recipient": _DIM_RECIPIENT, "manufacturer": _DIM_MANUFACTURER, "nature": _DIM_NATURE, "date": _DIM_DATE}
    checks = " UNION ALL ".join(
        f"SELECT '{name}_sk' AS columns, 'dim_{name}' AS dimension, count(*) AS observed FROM ({_FACT}) f WHERE {name}_sk <> sha256('~') "
        f"AND {name}_sk NOT IN (SELECT {name}_sk FROM (WITH silver AS (SELECT * FROM earlier) {sql}))"
        for name, sql in dimensions.items()
    )
    return with_silver(
        f", earlier AS ({earlier}), checks AS ({checks}) "
        "SELECT 'manual-run' AS run_id, 'gold_references' AS pipeline, 'references' AS check_type, columns, 'error' AS severity, observed = 0 AS passed, observed, "
        "'found ' || observed || ', expected no ' || columns || ' without a row in ' || dimension AS detail, TIMESTAMP '2026-01-01' AS checked_at FROM checks"
    )


GOLD_REFERENCES_SQL = _references_sql()


def _reconciliation_sql() -> str:
    from paystar.operators.conform import PAYMENT_COLUMNS
    from paystar.plans.silver_sql import UNION_SOURCES_SQL, _latest

    ranked = _latest(UNION_SOURCES_SQL, list(PAYMENT_COLUMNS), keep_deletions=True)
    counts = (
        "SELECT 'source:general_payments' AS measure, count(*) AS rows FROM general_payments UNION ALL "
        "SELECT 'source:research_payments', count(*) FROM research_payments UNION ALL "
        f"SELECT 'silver_in', count(*) FROM ({UNION_SOURCES_SQL}) UNION ALL "
        "SELECT 'silver_out', count(*) FROM silver UNION ALL "
        f"SELECT 'deleted', count(*) FROM ({ranked}) WHERE upper(coalesce(change_type, '')) = 'DELETE' UNION ALL "
        + " UNION ALL ".join(
            f"SELECT 'gold:{t}', count(*) FROM {t}"
            for t in ("dim_recipient", "dim_manufacturer", "dim_nature", "dim_date", "fact_payment")
        )
    )
    return with_star(
        f", counts AS ({counts}) SELECT measure, rows FROM counts UNION ALL "
        "SELECT 'superseded', (SELECT rows FROM counts WHERE measure = 'silver_in') - "
        "(SELECT rows FROM counts WHERE measure = 'silver_out') - (SELECT rows FROM counts WHERE measure = 'deleted')"
    )


ROW_RECONCILIATION_SQL = _reconciliation_sql()
