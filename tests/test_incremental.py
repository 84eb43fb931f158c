"""Incremental Silver merge: equals the full build, is idempotent and remembers deletions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paystar.operators.conform import PAYMENT_COLUMNS
from paystar.operators.merge import VERSION_COLUMNS, newer_versions
from paystar.plans import incremental, silver
from paystar.plans.silver import conformed_payments
from paystar.sources import tables
from paystar.sources.catalog import read_payments
from paystar.sources.settings import unless_set
from tests.conftest import data_dir
from tests.frames import spark_rows

T = [dt.datetime(2025, month, 1) for month in range(1, 6)]
NOTHING = {"inserted": 0, "updated": 0, "deleted": 0}


@pytest.mark.parametrize("cutoff", [incremental.CUTOFF, dt.datetime(2025, 3, 1)])
def test_merge_equals_full_build(spark, odd, cutoff):
    merged = incremental.silver_incremental_merge(spark, odd, cutoff)
    full = silver.silver_payments_build(spark, odd)
    assert merged.dtypes == full.dtypes and spark_rows(merged) == spark_rows(full)


def test_repeated_batch_is_a_no_op(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = conformed_payments(*read_payments(spark, data_dir("sf0.001")))
    is_new = rows["_ingest_timestamp"] >= incremental.CUTOFF
    incremental.start_silver(rows.where(~is_new), path)
    assert sum(incremental.upsert_silver(spark, path, rows.where(is_new)).values()) > 0
    before = tables.current_table(spark, path)
    assert incremental.upsert_silver(spark, path, rows.where(is_new)) == NOTHING
    assert incremental.upsert_silver(spark, path, rows) == NOTHING
    assert tables.current_table(spark, path) == before


def _rows(spark, *rows):
    """Conformed rows of (payment id, change type, load time, amount, program year)."""
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == '_ingest_timestamp' else 'string'}" for c in PAYMENT_COLUMNS)
    given = ("payment_id", "change_type", "_ingest_timestamp", "amount_usd", "program_year")
    return spark.createDataFrame([tuple(dict(zip(given, r, strict=True)).get(c) for c in PAYMENT_COLUMNS) for r in rows], schema)


def _amounts(spark, path):
    return {r["payment_id"]: float(r["amount_usd"]) for r in tables.read_table(spark, path).collect()}


def test_late_older_version_does_not_revive_a_deletion(spark, tmp_path):
    path = str(tmp_path / "silver")
    incremental.start_silver(_rows(spark, ("1", "NEW", T[0], "10", "2024"), ("2", "NEW", T[0], "1", None)), path)
    assert incremental.upsert_silver(spark, path, _rows(spark, ("1", "DELETE", T[2], "10", "2024")))["deleted"] == 1
    assert incremental.upsert_silver(spark, path, _rows(spark, ("1", "CHANGED", T[1], "12", "2024"))) == NOTHING
    assert _amounts(spark, path) == {"2": 1.0}
    assert incremental.upsert_silver(spark, path, _rows(spark, ("1", "CHANGED", T[3], "13", "2024"), ("2", "DELETE", T[3], "1", None))) == {
        "inserted": 1, "updated": 0, "deleted": 1,
    }
    assert _amounts(spark, path) == {"1": 13.0}


def test_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "silver")
    incremental.start_silver(_rows(spark, ("1", "NEW", T[0], "1", "2023"), ("2", "NEW", T[0], "2", "2024"), ("3", "NEW", T[0], "3", "2025")), path)
    untouched = {f for f in tables.data_files(spark, path) if "=2023" in f}
    # A payment that moves to another year leaves the one that it was in.
    assert incremental.upsert_silver(spark, path, _rows(spark, ("2", "CHANGED", T[1], "4", "2025")))["updated"] == 1
    assert {f for f in tables.data_files(spark, path) if "=2023" in f} == untouched
    assert _amounts(spark, path) == {"1": 1.0, "2": 4.0, "3": 3.0}


def test_versions_are_narrow_and_silver_is_read_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "silver")
    incremental.start_silver(_rows(spark, ("1", "NEW", T[0], "1", "2023")), path)
    read, read_table = [], tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda s, p: read.append(p) or read_table(s, p))
    incremental.upsert_silver(spark, path, _rows(spark, ("1", "CHANGED", T[1], "2", "2023")))
    assert read.count(path) == 1 and read.count(incremental.versions_path(path)) == 1
    assert tuple(read_table(spark, incremental.versions_path(path)).columns) == VERSION_COLUMNS


def test_a_batch_is_shuffled_once(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = conformed_payments(*read_payments(spark, data_dir("sf0.001")))
    incremental.start_silver(rows, path)
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        newer = newer_versions(tables.read_table(spark, incremental.versions_path(path)), rows)
        plan = newer._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the batch and one of the known versions.
    assert plan.count("Exchange hashpartitioning") == 2


def test_null_payment_ids_are_one_payment(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = conformed_payments(*read_payments(spark, data_dir("sf0.001"))).limit(3)
    nameless = rows.withColumn("payment_id", F.lit(None).cast("string")).withColumn("change_type", F.lit("NEW"))
    incremental.start_silver(nameless, path)
    later = nameless.limit(1).withColumn("_ingest_timestamp", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    assert incremental.upsert_silver(spark, path, later) == NOTHING | {"updated": 1}
    assert [r["_ingest_timestamp"].year for r in tables.read_table(spark, path).collect()] == [2030]


def test_a_batch_meets_only_versions_that_it_may_replace(spark, tmp_path, monkeypatch):
    path, met = str(tmp_path / "silver"), []
    incremental.start_silver(_rows(spark, *((str(i), "NEW", T[0], "1", "2024") for i in range(500))), path)
    monkeypatch.setattr(incremental, "newer_versions", lambda versions, batch: met.append(versions.count()) or newer_versions(versions, batch))
    assert incremental.upsert_silver(spark, path, _rows(spark, ("7", "CHANGED", T[1], "2", "2024")))["updated"] == 1
    assert 1 <= met[0] < 10
