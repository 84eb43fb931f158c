"""Quality checks, suites, log and gates against their oracle SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from paystar.operators.quality import DataQualityError, Expectation, run_suite, single_check
from paystar.plans import quality_jobs as q
from paystar.plans import quality_sql as qs
from paystar.sources import tables
from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows, spark_rows

CASES = [
    ("dq_not_null", q.dq_not_null, qs.DQ_NOT_NULL_SQL),
    ("dq_unique", q.dq_unique, qs.DQ_UNIQUE_SQL),
    ("dq_row_count_min", q.dq_row_count_min, qs.DQ_ROW_COUNT_MIN_SQL),
    ("dq_accepted_values", q.dq_accepted_values, qs.DQ_ACCEPTED_VALUES_SQL),
    ("dq_non_negative", q.dq_non_negative, qs.DQ_NON_NEGATIVE_SQL),
    ("dq_suite", q.dq_suite, qs.DQ_SUITE_SQL),
    ("dq_log", q.dq_log, qs.DQ_LOG_SQL),
    ("dq_gate", q.dq_gate, qs.DQ_GATE_SQL),
    ("bronze_quality_gate", q.bronze_gate_evidence, qs.BRONZE_GATE_SQL),
    ("silver_quality_gate", q.silver_gate_evidence, qs.SILVER_GATE_SQL),
    ("gold_quality_gate", q.gold_gate_evidence, qs.GOLD_GATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_gate_raises_by_default_and_returns_only_its_own_rows(spark, tmp_path):
    folder, log_path = data_dir("sf0.001"), str(tmp_path / "log")
    checks = q.bronze_quality_gate(spark, folder, log_path, fail_on_error=False).count()
    assert q.bronze_quality_gate(spark, folder, log_path, fail_on_error=False).count() == checks
    with pytest.raises(DataQualityError):
        q.bronze_quality_gate(spark, folder, log_path)
    assert tables.read_table(spark, log_path).count() == 3 * checks


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])


def test_unique_counts_surplus_rows_with_null_as_value(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("a", "3"), (None, "4"), (None, "5")], SCHEMA)
    assert spark_rows(single_check(df, Expectation("unique", ("k",)))) == [("unique", "k", False, 3)]


def test_not_null_counts_a_row_once(spark):
    df = spark.createDataFrame([(None, None), ("x", "y"), (" ", "")], SCHEMA)
    assert spark_rows(single_check(df, Expectation("not_null", ("k", "v")))) == [("not_null", "k,v", False, 1)]


def test_empty_table_only_row_minimum_fails(spark):
    df = spark.createDataFrame([], SCHEMA)
    suite = [
        Expectation("not_null", ("k",), check_no=1),
        Expectation("unique", ("k",), check_no=2),
        Expectation("row_count_min", min_value=1, check_no=3),
        Expectation("accepted_values", ("k",), accepted=("a",), check_no=4),
        Expectation("non_negative", ("v",), check_no=5),
    ]
    rows = run_suite(df, suite, run_id="r", pipeline="p", checked_at=dt.datetime(2026, 1, 1)).collect()
    assert [r["observed"] for r in rows] == [0, 0, 0, 0, 0]
    assert [r["passed"] for r in rows] == [True, True, False, True, True]


def test_unknown_check_type_and_severity_are_errors(spark):
    df = spark.createDataFrame([("a", "1")], SCHEMA)
    with pytest.raises(ValueError):
        run_suite(df, [Expectation("between", ("k",))], run_id="r", pipeline="p", checked_at=dt.datetime(2026, 1, 1))
    with pytest.raises(ValueError):
        run_suite(
            df, [Expectation("not_null", ("k",), severity="eror")], run_id="r", pipeline="p",
            checked_at=dt.datetime(2026, 1, 1),
        )


def test_failed_error_gate_is_logged_before_it_raises(spark, tmp_path):
    df = spark.createDataFrame([("a", "1"), ("a", "-2")], SCHEMA)
    suite = [
        Expectation("unique", ("k",), check_no=1),
        Expectation("non_negative", ("v",), severity="warn", check_no=2),
    ]
    results = run_suite(df, suite, run_id="r", pipeline="p", checked_at=dt.datetime(2026, 1, 1))
    log = str(tmp_path / "log")
    with pytest.raises(DataQualityError):
        q.run_gate(results, log)
    logged = tables.read_table(spark, log).collect()
    assert sorted(r["check_type"] for r in logged) == ["non_negative", "unique"]


def test_failed_warning_only_continues(spark, tmp_path):
    df = spark.createDataFrame([("a", "-1")], SCHEMA)
    results = run_suite(
        df, [Expectation("non_negative", ("v",), severity="warn")], run_id="r", pipeline="p",
        checked_at=dt.datetime(2026, 1, 1),
    )
    summary = q.run_gate(results, str(tmp_path / "log"))
    assert summary["summary"] == "0/1 checks passed" and summary["raises"] is False


def test_empty_results_write_nothing(spark, tmp_path):
    from paystar.operators.quality import RESULT_SCHEMA

    log = str(tmp_path / "log")
    assert q.append_results(spark.createDataFrame([], RESULT_SCHEMA), log) is None
    assert not tables.table_exists(spark, log)
