"""Gold star, star reports and Silver/Bronze reports against their oracle SQL."""

from __future__ import annotations

import pytest

from paystar.plans import gold, gold_sql, reports, reports_sql, silver_sql
from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows

CASES = [
    ("dim_recipient", gold.dim_recipient, gold_sql.DIM_RECIPIENT_SQL),
    ("dim_manufacturer", gold.dim_manufacturer, gold_sql.DIM_MANUFACTURER_SQL),
    ("dim_nature", gold.dim_nature, gold_sql.DIM_NATURE_SQL),
    ("dim_date", gold.dim_date, gold_sql.DIM_DATE_SQL),
    ("fact_payment", gold.fact_payment, gold_sql.FACT_PAYMENT_SQL),
    ("surrogate_key", gold.surrogate_key, gold_sql.SURROGATE_KEY_SQL),
    ("high_scrutiny_spend", gold.high_scrutiny_spend_by_manufacturer, gold_sql.HIGH_SCRUTINY_SPEND_SQL),
    ("fact_orphan_keys", gold.fact_orphan_keys, gold_sql.FACT_ORPHAN_KEYS_SQL),
    ("spend_by_nature_month", gold.spend_by_nature_month, gold_sql.SPEND_BY_NATURE_MONTH_SQL),
    ("month_end_spend_share", gold.month_end_spend_share, gold_sql.MONTH_END_SPEND_SHARE_SQL),
    ("top_recipients", reports.top_recipients_by_manufacturer, reports_sql.TOP_RECIPIENTS_SQL),
    ("recipient_spend_summary", reports.recipient_spend_summary, reports_sql.RECIPIENT_SPEND_SUMMARY_SQL),
    ("state_specialty_spend", reports.state_specialty_spend, reports_sql.STATE_SPECIALTY_SPEND_SQL),
    ("disputed_payments", reports.disputed_payments_by_manufacturer, reports_sql.DISPUTED_PAYMENTS_SQL),
    ("manufacturer_alias_report", reports.manufacturer_alias_report, reports_sql.MANUFACTURER_ALIAS_SQL),
    ("program_year_mismatch", reports.program_year_mismatch, reports_sql.PROGRAM_YEAR_MISMATCH_SQL),
    ("peer_share_by_nature", reports.peer_share_by_nature, reports_sql.PEER_SHARE_SQL),
    ("peer_filter", reports.peer_filter, reports_sql.PEER_FILTER_SQL),
    ("bronze_duplicate_ids", reports.bronze_duplicate_ids, reports_sql.BRONZE_DUPLICATE_IDS_SQL),
    ("restatement_history", reports.restatement_history, reports_sql.RESTATEMENT_HISTORY_SQL),
    ("recipient_specialty_history", reports.recipient_specialty_history, reports_sql.RECIPIENT_SPECIALTY_HISTORY_SQL),
    ("round_amount_spend", reports.round_amount_spend_by_manufacturer, reports_sql.ROUND_AMOUNT_SPEND_SQL),
    ("recipient_concentration", reports.recipient_concentration_by_manufacturer, reports_sql.RECIPIENT_CONCENTRATION_SQL),
    ("spend_by_form_and_year", reports.spend_by_form_and_year, reports_sql.SPEND_BY_FORM_AND_YEAR_SQL),
    ("research_study_satellite", reports.research_study_satellite, silver_sql.RESEARCH_STUDY_SATELLITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
