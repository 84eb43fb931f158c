"""Audit jobs against their SQL, and exact ranks where one group holds most rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from paystar.operators import audit
from paystar.operators.ranking import running_counts
from paystar.plans import audit as jobs
from paystar.plans import audit_sql
from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows

CASES = {
    "risk": (jobs.fact_risk_score, audit_sql.FACT_RISK_SCORE_SQL),
    "duplicates": (jobs.suspected_duplicate_payments, audit_sql.SUSPECTED_DUPLICATES_SQL),
    "changes": (jobs.refresh_change_report, audit_sql.REFRESH_CHANGES_SQL),
    "unknown": (jobs.unknown_recipient_match, audit_sql.UNKNOWN_RECIPIENTS_SQL),
    "peers": (jobs.recipient_peer_comparison, audit_sql.PEER_COMPARISON_SQL),
    "sources": (jobs.payment_source_trace, audit_sql.SOURCE_TRACE_SQL),
    "columns": (jobs.bronze_column_profile, audit_sql.COLUMN_PROFILE_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


PAYMENT = (
    "payment_id string, recipient_key string, manufacturer_name_norm string, nature_of_payment string, amount_usd decimal(18,2), payment_date date"
)


def test_ranks_within_a_group_that_holds_most_rows(spark, many_ranges):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.9 else rng.choice(["a", None]), rng.choice([None, *range(300)])) for _ in range(4000)]
    got = running_counts(spark.createDataFrame(rows, "g string, v int").repartition(5), ["g"], "v").collect()
    for group in ("hot", "a", None):
        values = sorted(v for g, v in rows if g == group and v is not None)
        mine = {r["v"]: (r["count"], r["below"], r["total"]) for r in got if r["g"] == group}
        assert mine == {v: (values.count(v), bisect.bisect_left(values, v), len(values)) for v in values}


def test_unusual_amounts_of_a_nature_with_most_payments(spark, many_ranges):
    rng = random.Random(3)
    rows = [(str(i), "r", "m", "Gift" if i % 20 else None, Decimal(rng.randrange(1, 400)) + Decimal("0.5"), dt.date(2024, 5, 2)) for i in range(3000)]
    rows += [("none", "r", "m", "Gift", None, None)]
    got = {r["payment_id"]: r["rules"] for r in audit.risk_scores(spark.createDataFrame(rows, PAYMENT)).collect()}
    for nature in ("Gift", None):
        amounts = sorted(r[4] for r in rows if r[3] == nature and r[4] is not None)
        for payment_id, *_, amount, _ in (r for r in rows if r[3] == nature):
            unusual = amount is not None and bisect.bisect_left(amounts, amount) >= 0.99 * len(amounts)
            assert got[payment_id] == (["unusual_amount"] if unusual else [])


def test_duplicates_chain_over_more_than_a_week(spark):
    days = [1, 7, 14, 14, 22, 31]
    rows = [(f"p{i}", "PHYS:1", None, "x", Decimal(10), dt.date(2024, 1, d)) for i, d in enumerate(days)]
    rows += [(f"u{i}", "UNKNOWN", "m", "x", Decimal(10), dt.date(2024, 1, 1)) for i in range(3)]
    (group,) = audit.suspected_duplicates(spark.createDataFrame(rows, PAYMENT)).collect()
    assert (group.first_date.day, group.last_date.day, group.payment_ids, group.surplus_amount) == (1, 14, ["p0", "p1", "p2", "p3"], 30)


def test_a_name_with_two_families_is_an_error(spark):
    payments = spark.createDataFrame([("1", "PHYS:1", "A", "x", Decimal(1), None)], PAYMENT)
    twice = spark.createDataFrame([("A", "F"), ("A", "G")], "manufacturer_name_norm string, family string")
    with pytest.raises(ValueError, match="two families"):
        audit.family_spend(payments, twice)


def test_only_restated_payments_are_compared(spark):
    """A payment that no later load carries can't be reported, whatever else is in the tables."""
    folder = data_dir("sf0.001")
    late = jobs.refresh_change_report(spark, folder, dt.datetime(2100, 1, 1))
    assert late.count() == 0


def test_pairs_of_manufacturer_and_recipient_are_shuffled_once(spark):
    payments = spark.createDataFrame([("A", "PHYS:1", Decimal(1))], "manufacturer_name_norm string, recipient_key string, amount_usd decimal(18,2)")
    crosswalk = spark.createDataFrame([("A", "F")], "manufacturer_name_norm string, family string")
    spend = audit.family_spend(payments, crosswalk)
    plan = spend._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\((entity|manufacturer_name_norm)#\d+, recipient_key#", plan)) == 1
    assert [tuple(r) for r in spend.collect()] == [("F", ["A"], 1, Decimal(1), 1, 0)]
