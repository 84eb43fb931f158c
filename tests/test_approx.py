"""Approximate reports against exact brute-force answers computed from Silver."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from paystar.plans import reports, silver
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_recipients_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {
        r[0]: (r[1], r[2])
        for r in silver.silver(spark, folder)
        .groupBy("manufacturer_name_norm")
        .agg(F.count(F.lit(1)), F.count_distinct("recipient_key"))
        .collect()
    }
    got = reports.approx_distinct_recipients_by_manufacturer(spark, folder).collect()
    assert {r["manufacturer_key"] for r in got} == set(exact)
    for r in got:
        payments, distinct = exact[r["manufacturer_key"]]
        assert r["payments"] == payments
        assert abs(r["estimated_recipients"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_group_values_with_rank_error_under_one_percent(spark, scale):
    folder = data_dir(scale)
    amounts: dict = {}
    for r in silver.silver(spark, folder).where(F.col("amount_usd").isNotNull()).select("nature_of_payment", "amount_usd").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    got = reports.approx_amount_quantiles_by_nature(spark, folder).collect()
    assert {r["nature_of_payment"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["nature_of_payment"]])
        assert r["amounts"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            at_most = bisect.bisect_right(values, v) / len(values)
            below = bisect.bisect_left(values, v) / len(values)
            # v satisfies the rank bound when some rank within its run of equal values is within 0.01 of q.
            assert below - 0.01 <= q <= at_most + 0.01
