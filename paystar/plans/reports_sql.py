"""Oracle SQL (DuckDB dialect) stating what the audit reports return."""

from __future__ import annotations

from paystar.plans.silver_sql import with_silver

TOP_RECIPIENTS_SQL = with_silver(
    "SELECT manufacturer_key, CAST(rank AS INTEGER) AS rank, recipient_key, total_amount, payments FROM ("
    "SELECT manufacturer_name_norm AS manufacturer_key, recipient_key, total_amount, payments, "
    "row_number() OVER (PARTITION BY manufacturer_name_norm ORDER BY total_amount DESC, recipient_key ASC) AS rank "
    "FROM (SELECT manufacturer_name_norm, recipient_key, count(*) AS payments, "
    "CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount FROM silver GROUP BY ALL) WHERE total_amount IS NOT NULL"
    ") WHERE rank <= 10"
)

RECIPIENT_SPEND_SUMMARY_SQL = with_silver(
    "SELECT recipient_key, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "count(DISTINCT manufacturer_name_norm) AS manufacturers, min(payment_date) AS first_payment, "
    "max(payment_date) AS last_payment FROM silver GROUP BY recipient_key"
)

STATE_SPECIALTY_SPEND_SQL = with_silver(
    "SELECT recipient_state, recipient_specialty, count(*) AS payments, "
    "CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT recipient_key) AS recipients "
    "FROM silver GROUP BY recipient_state, recipient_specialty"
)

DISPUTED_PAYMENTS_SQL = with_silver(
    "SELECT manufacturer_name_norm AS manufacturer_key, program_year, count(*) AS payments, "
    "count(*) FILTER (WHERE dispute_indicator = 'Yes') AS disputed, "
    "CAST(coalesce(sum(amount_usd) FILTER (WHERE dispute_indicator = 'Yes'), 0) AS DECIMAL(28,2)) AS disputed_amount "
    "FROM silver GROUP BY manufacturer_name_norm, program_year"
)

MANUFACTURER_ALIAS_SQL = with_silver(
    "SELECT manufacturer_name_norm AS manufacturer_key, "
    "coalesce(list_sort(list_distinct(list(manufacturer_name))), []) AS names, "
    "coalesce(list_sort(list_distinct(list(manufacturer_id))), []) AS ids, count(*) AS payments "
    "FROM silver GROUP BY manufacturer_name_norm"
)

PROGRAM_YEAR_MISMATCH_SQL = with_silver(
    "SELECT payment_id, program_year, payment_date, manufacturer_name_norm, amount_usd, "
    "CAST(program_year - year(payment_date) AS INTEGER) AS years_apart FROM silver "
    "WHERE payment_date IS NOT NULL AND program_year IS NOT NULL AND year(payment_date) <> program_year"
)

_PEERS = "(SELECT DISTINCT upper(trim(peer_name, ' ')) AS k FROM peer_manufacturers)"

PEER_SHARE_SQL = with_silver(
    "SELECT nature_of_payment, manufacturer_key, amount, "
    "CASE WHEN sum(amount) OVER (PARTITION BY nature_of_payment) <> 0 THEN "
    "CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY nature_of_payment) AS DOUBLE) END AS share "
    "FROM (SELECT nature_of_payment, manufacturer_name_norm AS manufacturer_key, "
    "CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount FROM silver "
    f"WHERE upper(trim(manufacturer_name, ' ')) IN {_PEERS} GROUP BY ALL)"
)

PEER_FILTER_SQL = (
    "SELECT record_id, ingest_source_file, manufacturer_name FROM general_payments "
    f"WHERE upper(trim(manufacturer_name, ' ')) IN {_PEERS}"
)

BRONZE_DUPLICATE_IDS_SQL = (
    "SELECT record_id, sum(_copies) AS rows, count(DISTINCT ingest_run_id) AS loads, count(*) AS distinct_versions, "
    "list_sort(list_distinct(list(ingest_source_file))) AS source_files "
    "FROM (SELECT *, count(*) AS _copies FROM general_payments GROUP BY ALL) GROUP BY record_id HAVING sum(_copies) >= 2"
)

RESTATEMENT_HISTORY_SQL = (
    "WITH per_load AS (SELECT record_id, ingest_timestamp, list_distinct(list(change_type)) AS types "
    "FROM general_payments GROUP BY record_id, ingest_timestamp) "
    "SELECT record_id, count(*) AS loads, min(ingest_timestamp) AS first_loaded, max(ingest_timestamp) AS last_loaded, "
    "list_sort(list_distinct(flatten(list(types)))) AS change_types, "
    "list_sort(arg_max(types, ingest_timestamp)) AS last_change_types "
    "FROM per_load GROUP BY record_id HAVING count(*) >= 2"
)

RECIPIENT_SPECIALTY_HISTORY_SQL = with_silver(
    "SELECT recipient_key, CAST(row_number() OVER w AS INTEGER) AS version, recipient_specialty AS specialty, "
    "payment_date AS valid_from, CAST(lead(payment_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, "
    "lead(payment_date) OVER w IS NULL AS is_current FROM ("
    "SELECT *, lag(recipient_specialty) OVER v AS prev, row_number() OVER v AS pos FROM silver "
    "WHERE payment_date IS NOT NULL WINDOW v AS (PARTITION BY recipient_key ORDER BY payment_date, payment_id)) "
    "WHERE pos = 1 OR recipient_specialty IS DISTINCT FROM prev "
    "WINDOW w AS (PARTITION BY recipient_key ORDER BY payment_date, payment_id)"
)

ROUND_AMOUNT_SPEND_SQL = with_silver(
    "SELECT manufacturer_name_norm AS manufacturer_key, count(*) AS payments, "
    "CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "count(*) FILTER (WHERE amount_usd <> 0 AND amount_usd % 100 = 0) AS round_payments, "
    "CAST(coalesce(sum(amount_usd) FILTER (WHERE amount_usd <> 0 AND amount_usd % 100 = 0), 0) AS DECIMAL(28,2)) AS round_amount "
    "FROM silver GROUP BY manufacturer_name_norm"
)

RECIPIENT_CONCENTRATION_SQL = with_silver(
    ", pairs AS (SELECT manufacturer_name_norm AS m, recipient_key, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS t "
    "FROM silver GROUP BY ALL), ranked AS (SELECT m, t, row_number() OVER (PARTITION BY m ORDER BY t DESC, recipient_key) AS rk "
    "FROM pairs WHERE t IS NOT NULL), top AS (SELECT m, CAST(sum(t) AS DECIMAL(28,2)) AS top_amount FROM ranked WHERE rk <= 10 GROUP BY m), "
    "per AS (SELECT manufacturer_name_norm AS m, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "count(DISTINCT recipient_key) AS recipients FROM silver GROUP BY manufacturer_name_norm) "
    "SELECT per.m AS manufacturer_key, total_amount, recipients, CAST(coalesce(top_amount, 0) AS DECIMAL(28,2)) AS top_amount, "
    "CASE WHEN total_amount IS NOT NULL AND total_amount <> 0 THEN CAST(top_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS top_share "
    "FROM per LEFT JOIN top ON per.m IS NOT DISTINCT FROM top.m"
)

SPEND_BY_FORM_AND_YEAR_SQL = with_silver(
    "SELECT program_year, form_of_payment, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "count(DISTINCT manufacturer_name_norm) AS manufacturers FROM silver GROUP BY program_year, form_of_payment"
)
