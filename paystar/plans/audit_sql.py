"""What the audit jobs return, in DuckDB SQL over the landed tables."""

from __future__ import annotations

from paystar.operators.audit import LOAD_COLUMNS
from paystar.operators.conform import LANDED_COLUMNS, PAYMENT_COLUMNS
from paystar.operators.dimensional import HIGH_SCRUTINY_NATURES
from paystar.plans.entities_sql import RECIPIENT_ENTITY_RESOLUTION_SQL
from paystar.plans.silver_sql import UNION_SOURCES_SQL, _amount, _date, _int, _latest, _prepared, with_silver

_NATURES = ", ".join(f"'{n}'" for n in HIGH_SCRUTINY_NATURES)
_RULES = {
    "high_scrutiny": (f"nature_of_payment IN ({_NATURES})", "nature_of_payment"),
    "period_end": ("payment_date = last_day(payment_date)", "payment_date"),
    "round_amount": ("amount_usd > 0 AND amount_usd % 100 = 0", "amount_usd"),
    "unusual_amount": ("amount_usd >= least_unusual", "amount_usd || ' from ' || least_unusual"),
}

FACT_RISK_SCORE_SQL = with_silver(
    ", ranked AS (SELECT *, rank() OVER (PARTITION BY nature_of_payment ORDER BY amount_usd NULLS LAST) - 1 AS below, "
    "count(amount_usd) OVER (PARTITION BY nature_of_payment) AS amounts FROM silver), "
    "scored AS (SELECT *, min(CASE WHEN below * 100 >= amounts * 99 THEN amount_usd END) OVER (PARTITION BY nature_of_payment) AS least_unusual FROM ranked), "
    "met AS (SELECT payment_id, [x FOR x IN ["
    + ", ".join(f"CASE WHEN {rule} THEN '{name}' END" for name, (rule, _) in _RULES.items())
    + "] IF x IS NOT NULL] AS rules, nullif(concat_ws('; ', "
    + ", ".join(f"CASE WHEN {rule} THEN '{name}: ' || {value} END" for name, (rule, value) in _RULES.items())
    + "), '') AS evidence FROM scored) SELECT payment_id, len(rules) AS risk_score, rules, evidence FROM met"
)

_SAME = "recipient_key, manufacturer_name_norm, amount_usd"
SUSPECTED_DUPLICATES_SQL = with_silver(
    f", dated AS (SELECT *, CASE WHEN payment_date - lag(payment_date) OVER (PARTITION BY {_SAME} ORDER BY payment_date) <= 7 THEN 0 ELSE 1 END AS begins "
    "FROM silver WHERE amount_usd IS NOT NULL AND payment_date IS NOT NULL AND recipient_key <> 'UNKNOWN'), "
    f"runs AS (SELECT *, sum(begins) OVER (PARTITION BY {_SAME} ORDER BY payment_date) AS run FROM dated) "
    "SELECT recipient_key, manufacturer_name_norm AS manufacturer_key, amount_usd, min(payment_date) AS first_date, max(payment_date) AS last_date, "
    "count(*) AS payments, list_sort(list(payment_id)) AS payment_ids, CAST(amount_usd * (count(*) - 1) AS DECIMAL(28,2)) AS surplus_amount "
    f"FROM runs GROUP BY {_SAME}, run HAVING count(*) > 1"
)

_COMPARED = sorted(c for c in (*PAYMENT_COLUMNS, "recipient_key", "manufacturer_name_norm") if c != "payment_id" and c not in LOAD_COLUMNS)
_EARLIER = f"SELECT * FROM ({UNION_SOURCES_SQL}) WHERE _ingest_timestamp < TIMESTAMP '2026-01-01'"
REFRESH_CHANGES_SQL = with_silver(
    f", earlier AS ({_prepared(_latest(_EARLIER, list(PAYMENT_COLUMNS)))}), compared AS ("
    "SELECT coalesce(o.payment_id, n.payment_id) AS payment_id, o._ingest_run_id IS NULL AS added, n._ingest_run_id IS NULL AS removed, [x FOR x IN ["
    + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
    + "] IF x IS NOT NULL] AS differ, o.amount_usd AS old_amount_usd, n.amount_usd AS new_amount_usd "
    "FROM earlier o FULL JOIN silver n ON o.payment_id IS NOT DISTINCT FROM n.payment_id) "
    "SELECT payment_id, CASE WHEN added THEN 'inserted' WHEN removed THEN 'deleted' ELSE 'updated' END AS change, "
    "CASE WHEN added OR removed THEN [] ELSE differ END AS changed_columns, old_amount_usd, new_amount_usd "
    "FROM compared WHERE added OR removed OR len(differ) > 0"
)

_NAME = "upper(recipient_first_name) AS a, upper(recipient_last_name) AS b, upper(recipient_state) AS c"
UNKNOWN_RECIPIENTS_SQL = with_silver(
    f", entities AS (SELECT * FROM ({RECIPIENT_ENTITY_RESOLUTION_SQL})), "
    f"people AS (SELECT DISTINCT component_id, {_NAME} FROM silver JOIN entities ON node_id = recipient_key), "
    f"unknown AS (SELECT payment_id, {_NAME} FROM silver WHERE recipient_key = 'UNKNOWN') "
    "SELECT payment_id, count(component_id) AS candidates, CASE WHEN count(component_id) = 1 THEN min(component_id) END AS matched_recipient "
    "FROM unknown LEFT JOIN people USING (a, b, c) GROUP BY payment_id"
)

_PEERS = "program_year, recipient_class, specialty"
PEER_COMPARISON_SQL = with_silver(
    ", latest AS (SELECT *, row_number() OVER (PARTITION BY recipient_key ORDER BY payment_date DESC NULLS LAST, payment_id DESC) AS n FROM silver), "
    "recipients AS (SELECT recipient_key, recipient_specialty AS specialty, "
    "CASE WHEN teaching_hospital_id IS NULL THEN 'Individual' ELSE 'Teaching Hospital' END AS recipient_class FROM latest WHERE n = 1), "
    "totals AS (SELECT recipient_key, program_year, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount FROM silver "
    "WHERE recipient_key <> 'UNKNOWN' AND program_year IS NOT NULL AND amount_usd IS NOT NULL GROUP BY ALL), "
    f"ranked AS (SELECT *, count(*) OVER (PARTITION BY {_PEERS}) AS peers, median(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY {_PEERS}) AS median_amount, "
    f"rank() OVER (PARTITION BY {_PEERS} ORDER BY total_amount DESC) AS peer_rank FROM totals JOIN recipients USING (recipient_key)) "
    "SELECT recipient_key, program_year, recipient_class, specialty, total_amount, peers, median_amount, "
    "CASE WHEN median_amount > 0 THEN CAST(total_amount AS DOUBLE) / median_amount END AS times_median, peer_rank FROM ranked"
)

_KEYS = ("payment_id", "_ingest_timestamp", "program_year")
_TRACED = sorted(c for c in (*PAYMENT_COLUMNS, "recipient_key", "manufacturer_name_norm") if c not in _KEYS)
_WITH_FILE = UNION_SOURCES_SQL.replace(" FROM ", ", ingest_source_file FROM ")
SOURCE_TRACE_SQL = with_silver(
    f", sources AS ({_prepared(_WITH_FILE).replace(' FROM (', ', ingest_source_file FROM (', 1)}) "
    "SELECT s.payment_id, count(*) AS source_rows, list_sort(list_distinct(list(r.ingest_source_file))) AS source_files, [x FOR x IN ["
    + ", ".join(f"CASE WHEN count(DISTINCT r.{c}) + CAST(bool_or(r.{c} IS NULL) AS INT) > 1 THEN '{c}' END" for c in _TRACED)
    + "] IF x IS NOT NULL] AS conflicting_columns FROM silver s JOIN sources r ON "
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in _KEYS)
    + " GROUP BY s.payment_id"
)

_LANDED = {LANDED_COLUMNS[c] for c in PAYMENT_COLUMNS if c in LANDED_COLUMNS and not c.startswith("_")} | {"payment_publication_date"}
_SOURCE_COLUMNS = {
    "general_payments": sorted(_LANDED | {"contextual_information"}),
    "research_payments": sorted(_LANDED - {"number_of_payments", "nature_of_payment"} | {"name_of_study", "clinical_trial_id", "expenditure_category"}),
}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count(v) AS missing, count(DISTINCT v) AS distinct_values, "
    f"max(length(v)) AS max_length, count({_int('v')}) AS integers, count({_amount('v')}) AS amounts, count({_date('v')}) AS dates "
    f"FROM (SELECT CASE WHEN trim({c}, ' ') <> '' THEN {c} END AS v FROM {table})"
    for table, columns in _SOURCE_COLUMNS.items()
    for c in columns
)
