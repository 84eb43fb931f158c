"""Oracle SQL (DuckDB) for the table storage jobs: the rows written must read back unchanged."""

TABLE_OVERWRITE_SQL = "SELECT * FROM general_payments"
TABLE_COMPACT_SQL = "SELECT * FROM general_payments"
TABLE_APPEND_SQL = "SELECT * FROM general_payments UNION ALL BY NAME SELECT * FROM research_payments"
