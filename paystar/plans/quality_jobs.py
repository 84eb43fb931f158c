"""Quality checks, suites, the evidence log and the gates between layers.

A gate evaluates a suite, appends every result to the append-only quality log, and
only then decides: a failed ``error`` check raises :class:`DataQualityError`; a
failed ``warn`` check is reported and the run continues.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paystar.operators import dimensional as dims
from paystar.operators.quality import (
    RESULT_SCHEMA,
    DataQualityError,
    Expectation,
    gate_summary,
    load_suite,
    run_suite,
    single_check,
)
from paystar.plans.silver import silver
from paystar.sources import tables
from paystar.sources.catalog import EXPECTATIONS, read_payments, read_table
from paystar.sources.scratch import fresh_dir, materialize, work_folder

log = logging.getLogger(__name__)
RUN_ID = "manual-run"
CLOCK = dt.datetime(2026, 1, 1, 0, 0, 0)
CHANGE_TYPES = ("NEW", "CHANGED", "UNCHANGED", "DELETE")


# ---- single checks ---------------------------------------------------------------


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of general payments with a NULL program year or amount."""
    general, _ = read_payments(spark, source_dir)
    return single_check(general, Expectation("not_null", ("program_year", "total_amount_usd")))


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows on record id in general payments."""
    general, _ = read_payments(spark, source_dir)
    return single_check(general, Expectation("unique", ("record_id",)))


def dq_row_count_min(spark: SparkSession, source_dir: str, minimum: int = 1000) -> DataFrame:
    """Row count of research payments against a minimum."""
    _, research = read_payments(spark, source_dir)
    return single_check(research, Expectation("row_count_min", min_value=minimum))


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change types outside the accepted list, compared exactly."""
    general, _ = read_payments(spark, source_dir)
    return single_check(general, Expectation("accepted_values", ("change_type",), accepted=CHANGE_TYPES))


def dq_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative Silver amounts."""
    return single_check(silver(spark, source_dir), Expectation("non_negative", ("amount_usd",)))


# ---- suites -----------------------------------------------------------------------


def evaluate_suites(
    targets: Sequence[tuple[str, DataFrame]],
    expectations: DataFrame,
    run_id: str,
    checked_at: dt.datetime,
) -> DataFrame:
    """Results of several (suite, table) pairs, stacked in the given order."""
    parts = [
        run_suite(df, load_suite(expectations, suite), run_id=run_id, pipeline=suite, checked_at=checked_at)
        for suite, df in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_suite(spark: SparkSession, source_dir: str, run_id: str = RUN_ID, checked_at: dt.datetime = CLOCK) -> DataFrame:
    """Suites ``bronze_general`` and ``bronze_general_peer`` on general payments, without logging."""
    general, _ = read_payments(spark, source_dir)
    exp = read_table(spark, source_dir, EXPECTATIONS)
    return evaluate_suites([("bronze_general", general), ("bronze_general_peer", general)], exp, run_id, checked_at)


def append_results(results: DataFrame, log_path: str) -> DataFrame | None:
    """Append results to the quality log; no rows write nothing (and create no table).

    The results are computed once into scratch Parquet; the emptiness test and the append
    read that copy instead of re-running the checks. Returns the appended rows.
    """
    spark = results.sparkSession
    before = tables.current_table(spark, log_path)
    with work_folder(spark, "quality-results") as work:
        computed = work.store(results)
        if computed.isEmpty():
            return None
        tables.write_table(computed, log_path, mode="append", merge_schema=True)
    return tables.rows_since(spark, log_path, before)


def dq_log(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """The quality log after appending two runs' suite results and then an empty result list."""
    log_path = log_path or fresh_dir(spark, "quality-log")
    for rid in ("R1", "R2"):
        append_results(dq_suite(spark, source_dir, run_id=rid), log_path)
    append_results(spark.createDataFrame([], RESULT_SCHEMA), log_path)
    return tables.read_table(spark, log_path)


def run_gate(results: DataFrame, log_path: str, fail_on_error: bool = True) -> dict:
    """Log the results, then summarise them and raise when an error check failed; without
    ``fail_on_error`` such a failure is only reported."""
    written = append_results(results, log_path)
    if written is None:
        return {"checks": 0, "passed_checks": 0, "summary": "0/0 checks passed", "raises": False}
    summary = gate_summary(written, fail_on_error).first().asDict()
    if summary["raises"]:
        raise DataQualityError(
            f"{len(summary['failed_errors'])} error check(s) failed: {', '.join(summary['failed_errors'])}"
        )
    if summary["failed_errors"]:
        log.warning("failed error checks, run goes on: %s", ", ".join(summary["failed_errors"]))
    return summary


def evidence_since(spark: SparkSession, log_path: str, before: tables.Table | None) -> DataFrame:
    """The results logged since the quality log was ``before``."""
    rows = tables.rows_since(spark, log_path, before)
    return spark.createDataFrame([], RESULT_SCHEMA) if rows is None else rows


def _gated(results: DataFrame, log_path: str | None, fail_on_error: bool) -> DataFrame:
    spark = results.sparkSession
    log_path = log_path or fresh_dir(spark, "quality-log")
    before = tables.current_table(spark, log_path)
    run_gate(results, log_path, fail_on_error)
    return evidence_since(spark, log_path, before)


def _keep(label: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: materialize(df, label)


def bronze_suite_results(spark, source_dir, run_id=RUN_ID, checked_at=CLOCK) -> DataFrame:
    general, research = read_payments(spark, source_dir)
    exp = read_table(spark, source_dir, EXPECTATIONS)
    return evaluate_suites([("bronze_general", general), ("bronze_research", research)], exp, run_id, checked_at)


def silver_suite_results(spark, source_dir, run_id=RUN_ID, checked_at=CLOCK, store=_keep("silver")) -> DataFrame:
    """Suite ``silver`` on Silver, written once so the aggregate and the uniqueness count share it."""
    exp = read_table(spark, source_dir, EXPECTATIONS)
    return evaluate_suites([("silver", store(silver(spark, source_dir)))], exp, run_id, checked_at)


def gold_suite_results(spark, source_dir, run_id=RUN_ID, checked_at=CLOCK, store=_keep("fact")) -> DataFrame:
    """Suite ``gold_fact`` on the payment fact, written once for the same reason."""
    exp = read_table(spark, source_dir, EXPECTATIONS)
    fact = store(dims.fact_payment(silver(spark, source_dir)))
    return evaluate_suites([("gold_fact", fact)], exp, run_id, checked_at)


def bronze_quality_gate(
    spark: SparkSession, source_dir: str, log_path: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Log the checks of both Bronze tables and return them; raises if an error check failed."""
    return _gated(bronze_suite_results(spark, source_dir), log_path, fail_on_error)


def silver_quality_gate(
    spark: SparkSession, source_dir: str, log_path: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Log the checks of Silver and return them; raises if an error check failed."""
    with work_folder(spark, "silver-gate") as work:
        return _gated(silver_suite_results(spark, source_dir, store=work.store), log_path, fail_on_error)


def gold_quality_gate(
    spark: SparkSession, source_dir: str, log_path: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Log the checks of the payment fact and return them; raises if an error check failed."""
    with work_folder(spark, "gold-gate") as work:
        return _gated(gold_suite_results(spark, source_dir, store=work.store), log_path, fail_on_error)


def bronze_gate_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the Bronze gate logs, whether or not it would stop a run."""
    return bronze_quality_gate(spark, source_dir, fail_on_error=False)


def silver_gate_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the Silver gate logs, whether or not it would stop a run."""
    return silver_quality_gate(spark, source_dir, fail_on_error=False)


def gold_gate_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the Gold gate logs, whether or not it would stop a run."""
    return gold_quality_gate(spark, source_dir, fail_on_error=False)


def dq_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the Bronze gate: counts, failed checks by severity and whether it stops the run."""
    return gate_summary(bronze_suite_results(spark, source_dir))
