"""Silver steps and the Silver build against their oracle SQL."""

from __future__ import annotations

import pytest

from paystar.plans import silver


def test_silver_does_not_depend_on_input_order_or_partitioning(spark):
    from pyspark.sql import functions as F

    from paystar.plans.silver import silver_from_tables
    from paystar.sources.catalog import read_payments
    from tests.conftest import data_dir
    from tests.frames import spark_rows

    general, research = read_payments(spark, data_dir("odd"))
    base = spark_rows(silver_from_tables(general, research))
    shuffled = silver_from_tables(
        general.orderBy(F.rand(5)).repartition(7), research.orderBy(F.rand(9)).repartition(3)
    )
    assert spark_rows(shuffled) == base


def test_rows_in_equal_rows_out_plus_superseded_plus_deleted(spark):
    from paystar.plans.star_build import row_reconciliation
    from tests.conftest import data_dir

    m = {r["measure"]: r["rows"] for r in row_reconciliation(spark, data_dir("odd")).collect()}
    assert m["silver_in"] == m["silver_out"] + m["superseded"] + m["deleted"]
    assert m["gold:fact_payment"] == m["silver_out"]
    assert m["silver_in"] == m["source:general_payments"] + m["source:research_payments"]


def test_absent_source_is_skipped(spark, tmp_path):
    from paystar.sources.catalog import read_payments
    from tests.conftest import data_dir

    general, _ = read_payments(spark, data_dir("odd"))
    general.write.parquet(str(tmp_path / "general_payments.parquet"))
    assert silver.union_sources(spark, str(tmp_path)).count() == general.count()


def test_dates_shuffle_only_what_ranks_versions_and_the_date(spark):
    from paystar.plans import gold
    from tests.conftest import data_dir

    node = gold.dim_date(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    shuffled = node.children().head().output()
    assert {shuffled.apply(i).name() for i in range(shuffled.size())} == {
        "payment_id", "payment_date", "_ingest_timestamp", "_is_deletion", "_v_year", "_v_digest"
    }


def test_versions_are_shuffled_with_a_digest_of_16_bytes(spark):
    from paystar.operators.cleanse import latest_version
    from tests.conftest import data_dir

    conformed = silver.union_sources(spark, data_dir("odd"))
    node = latest_version(conformed)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    shuffled = node.children().head().output()
    types = {shuffled.apply(i).name(): shuffled.apply(i).dataType().typeName() for i in range(shuffled.size())}
    assert types["_v_digest"] == "binary"
    # Stored versions keep it as text.
    kept = latest_version(conformed, keep_rank=True)
    assert all(len(r[0]) == 32 and r[0] == r[0].lower() for r in kept.select("_v_digest").collect())
