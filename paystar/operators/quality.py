"""Declarative data-quality expectations, evaluated as Spark aggregates.

A suite is a list of expectations on one table. Every not-null, row-count,
accepted-values and non-negative check of the suite is computed in one aggregate
over one scan; each uniqueness check is one grouped aggregate (rows minus distinct
key combinations, NULL counting as a value). A ``references`` check counts rows whose key has
no row in another table, which ``accepted`` names. The results are one row per
expectation, ready to append to the quality log.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.keys import NULL_TOKEN
from paystar.operators.conform import resolve_column

CHECK_TYPES = ("not_null", "unique", "row_count_min", "accepted_values", "non_negative", "references")

#: The hash key of a missing value, which refers to nothing.
NO_REFERENCE = hashlib.sha256(NULL_TOKEN.encode()).hexdigest()
SEVERITIES = ("error", "warn")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)
RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)


class DataQualityError(RuntimeError):
    """Raised by a gate when an error-severity expectation failed."""


@dataclass(frozen=True)
class Expectation:
    check_type: str
    columns: tuple[str, ...] | None = None
    min_value: int | None = None
    accepted: tuple[str, ...] | None = None
    severity: str | None = None
    check_no: int = 0

    @property
    def effective_severity(self) -> str:
        return "error" if self.severity is None else self.severity

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns) if self.columns else "-"

    def validate(self) -> None:
        if self.check_type not in CHECK_TYPES:
            raise ValueError(f"unknown check type {self.check_type!r}; known: {list(CHECK_TYPES)}")
        if self.effective_severity not in SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r}; known: {list(SEVERITIES)}")
        if self.check_type != "row_count_min" and not self.columns:
            raise ValueError(f"{self.check_type} needs columns")
        if self.check_type == "references" and (len(self.columns) != 1 or len(self.accepted or ()) != 1):
            raise ValueError("references needs one column, and the name of one table as accepted value")


def load_suite(expectations: DataFrame, suite: str) -> list[Expectation]:
    """The expectations of one suite in ``check_no`` order.

    The suite definition is configuration (a handful of rows per suite) and shapes
    the query plan, so it is read to the driver; repeated definition rows collapse.
    """
    rows = (
        expectations.where(F.col("suite") == suite)
        .select("check_no", "check_type", "columns", "min_value", "accepted", "severity")
        .distinct()
        .orderBy("check_no")
        .collect()
    )
    out = [
        Expectation(
            check_type=r["check_type"],
            columns=tuple(r["columns"]) if r["columns"] is not None else None,
            min_value=int(r["min_value"]) if r["min_value"] is not None else None,
            accepted=tuple(r["accepted"]) if r["accepted"] is not None else None,
            severity=r["severity"],
            check_no=int(r["check_no"]),
        )
        for r in rows
    ]
    for e in out:
        e.validate()
    return out


def _text_or_number(c: Column, dtype: T.DataType) -> Column:
    return c.try_cast("double") if isinstance(dtype, T.StringType) else c


def _observed_expr(df: DataFrame, e: Expectation, aliases: Mapping[str, str] | None = None) -> Column:
    if e.check_type == "row_count_min":
        return F.count(F.lit(1))
    cols = [resolve_column(df, c, aliases) for c in e.columns or ()]
    if e.check_type == "not_null":
        return F.count(F.lit(1)) - F.expr(f"count({', '.join(f'`{c}`' for c in cols)})")
    first = cols[0]
    if e.check_type == "accepted_values":
        allowed = list(e.accepted or ())
        outside = F.col(first).isNotNull() & ~F.col(first).isin(allowed) if allowed else F.col(first).isNotNull()
        return F.count_if(outside)
    if e.check_type == "non_negative":
        return F.count_if(_text_or_number(F.col(first), df.schema[first].dataType) < 0)
    raise ValueError(f"not a single-aggregate check: {e.check_type}")


def _expected(e: Expectation) -> str:
    """What the check expects, for the result's ``detail``."""
    match e.check_type:
        case "not_null":
            return f"no row lacking a value in {e.columns_text}"
        case "unique":
            return f"no second row for the same {e.columns_text}"
        case "row_count_min":
            return "a minimum, which is unset" if e.min_value is None else f"at least {e.min_value} rows"
        case "accepted_values":
            return f"no unlisted {e.columns[0]}"
        case "references":
            return f"no {e.columns[0]} without a row in {e.accepted[0]}"
        case _:
            return f"no {e.columns[0]} below zero"


def _meta(e: Expectation, observed: Column) -> Column:
    return F.struct(
        F.lit(e.check_no).alias("check_no"),
        F.lit(e.check_type).alias("check_type"),
        F.lit(e.columns_text).alias("columns"),
        F.lit(e.effective_severity).alias("severity"),
        F.lit(e.min_value).cast("bigint").alias("min_value"),
        observed.cast("bigint").alias("observed"),
        F.lit(_expected(e)).alias("_expected"),
    )


def _unmatched(df: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """One row with the rows of ``df`` whose ``key`` is in no row of ``table``. Keys are counted first,
    so one that many rows share meets the table once."""
    used = df.where(F.col(key).isNotNull() & (F.col(key) != NO_REFERENCE)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return used.join(table.select(F.col(key)), key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_unmatched"))


def observed_counts(
    df: DataFrame, expectations: Sequence[Expectation], aliases: Mapping[str, str] | None = None, references: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """One row per expectation with its observed count (a union of tiny aggregates).

    Declared column names match the table's regardless of case, or through ``aliases``.
    """
    single = [e for e in expectations if e.check_type not in ("unique", "references")]
    unique = [e for e in expectations if e.check_type == "unique"]
    parts: list[DataFrame] = []
    if single:
        agg = df.agg(*[_observed_expr(df, e, aliases).alias(f"_c{i}") for i, e in enumerate(single)])
        parts.append(agg.select(F.inline(F.array(*[_meta(e, F.col(f"_c{i}")) for i, e in enumerate(single)]))))
    for e in unique:
        keys = [resolve_column(df, c, aliases) for c in e.columns or ()]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        surplus = per_key.agg(F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).alias("_surplus"))
        parts.append(surplus.select(F.inline(F.array(_meta(e, F.col("_surplus"))))))
    for e in (e for e in expectations if e.check_type == "references"):
        if e.accepted[0] not in (references or {}):
            raise ValueError(f"no table {e.accepted[0]!r} to check {e.columns_text} against")
        unmatched = _unmatched(df, resolve_column(df, e.columns[0], aliases), references[e.accepted[0]])
        parts.append(unmatched.select(F.inline(F.array(_meta(e, F.col("_unmatched"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_suite(
    df: DataFrame,
    expectations: Sequence[Expectation],
    *,
    run_id: str,
    pipeline: str,
    checked_at: dt.datetime,
    aliases: Mapping[str, str] | None = None,
    references: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Result rows of a suite in ``check_no`` order; all share ``checked_at``.

    A ``row_count_min`` without a minimum fails: a control with no threshold must
    not pass silently. ``references`` holds the tables that keys may refer to, by name.
    """
    spark: SparkSession = df.sparkSession
    for e in expectations:
        e.validate()
    if not expectations:
        return spark.createDataFrame([], RESULT_SCHEMA)
    counts = observed_counts(df, expectations, aliases, references)
    passed = F.when(
        F.col("check_type") == "row_count_min", F.coalesce(F.col("observed") >= F.col("min_value"), F.lit(False))
    ).otherwise(F.col("observed") == 0)
    return counts.orderBy("check_no").select(
        F.lit(run_id).alias("run_id"),
        F.lit(pipeline).alias("pipeline"),
        "check_type",
        "columns",
        "severity",
        passed.alias("passed"),
        "observed",
        F.format_string("found %d, expected %s", "observed", "_expected").alias("detail"),
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def single_check(df: DataFrame, expectation: Expectation) -> DataFrame:
    """One check as one row: check_type, columns, passed, observed."""
    res = run_suite(df, [expectation], run_id="", pipeline="", checked_at=dt.datetime(1970, 1, 1))
    return res.select("check_type", "columns", "passed", "observed")


def gate_summary(results: DataFrame, fail_on_error: bool = True) -> DataFrame:
    """One row summarising a gate: counts, failed checks by severity, and whether it stops the run."""
    label = F.concat_ws(":", "pipeline", "check_type", "columns")
    failed = ~F.col("passed")
    agg = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.sort_array(F.collect_list(F.when(failed & (F.col("severity") == "error"), label))).alias("failed_errors"),
        F.sort_array(F.collect_list(F.when(failed & (F.col("severity") == "warn"), label))).alias("failed_warnings"),
    )
    return agg.select(
        "checks",
        "passed_checks",
        F.format_string("%d/%d checks passed", F.col("passed_checks"), F.col("checks")).alias("summary"),
        "failed_errors",
        "failed_warnings",
        ((F.size("failed_errors") > 0) & F.lit(fail_on_error)).alias("raises"),
    )
