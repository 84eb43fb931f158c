"""What the withdrawal of a load changes, in DuckDB SQL over the landed tables."""

from __future__ import annotations

from paystar.operators.conform import PAYMENT_COLUMNS
from paystar.plans.silver_sql import UNION_SOURCES_SQL, _latest
from paystar.plans.withdrawal import FAULTY_LOAD

_OTHERS = f"SELECT * FROM ({UNION_SOURCES_SQL}) WHERE _ingest_run_id <> '{FAULTY_LOAD}'"
LOAD_WITHDRAWAL_SQL = (
    f"WITH old AS ({_latest(UNION_SOURCES_SQL, list(PAYMENT_COLUMNS))}), new AS ({_latest(_OTHERS, list(PAYMENT_COLUMNS))}), "
    "both_states AS (SELECT coalesce(old.payment_id, new.payment_id) AS payment_id, "
    "CASE WHEN new._ingest_run_id IS NULL THEN 'removed' WHEN old._ingest_run_id IS NULL THEN 'revived' "
    "WHEN old._ingest_timestamp <> new._ingest_timestamp THEN 'restored' END AS effect, "
    "old._ingest_timestamp AS old_loaded_at, new._ingest_timestamp AS new_loaded_at "
    "FROM old FULL JOIN new ON old.payment_id IS NOT DISTINCT FROM new.payment_id) "
    "SELECT * FROM both_states WHERE effect IS NOT NULL"
)
