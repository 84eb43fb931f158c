"""Reading headed CSV extracts into Bronze: parse, quarantine, stamp lineage, bound.

Every field is read as a string under a schema built from the file's own header plus a
corrupt-record column, so a record with too few or too many fields is captured with
its raw text instead of being padded or cut silently. Files with different headers are
stacked by column name. Under a stored schema a file whose header names differ from it is an
error rather than a silent column swap. Quoted fields may hold commas, doubled quotes and
line breaks; a large file is still read by many tasks (see :mod:`paystar.sources.csv_records`).
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.sources import csv_records
from paystar.sources.scratch import WorkFolder

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def _string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in (*names, CORRUPT)])


def header_schema(spark: SparkSession, paths: Sequence[str], options: Mapping[str, str] | None = None) -> T.StructType:
    """All-string schema named by the first file's header, plus the corrupt-record column."""
    opts = {**CSV_OPTIONS, **(options or {})}
    return _string_schema(spark.read.options(**opts).option("inferSchema", "false").csv(paths[0]).columns)


def store_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Store a schema in Spark's JSON form at a new location, for ``stored_schema``."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(path)


def stored_schema(spark: SparkSession, path: str | None) -> T.StructType | None:
    """A schema stored as Spark's JSON form, or ``None`` (read as strings) when no path is
    configured or nothing is stored there. A stored file that does not parse is an error."""
    if not path:
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    return T.StructType.fromJson(json.loads(text))


def csv_scan(
    spark: SparkSession,
    paths: Sequence[str],
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
    work: WorkFolder | None = None,
) -> DataFrame:
    """Parsed records of the files, all strings, with the corrupt column, ``_source_file`` (bare
    name) and ``_record_no`` (1 for the first record after a file's header).

    Each file is read under its own header; a column that only other files have is NULL.
    ``schema`` (for example a stored one) replaces the headers'; a corrupt-record column is
    added when it lacks one. Lines are stored in ``work``, which must outlive the result, or
    else stay in the shared scratch folder.
    """
    if not paths:
        raise FileNotFoundError("no input files")
    opts = {**CSV_OPTIONS, **(options or {})}
    records = csv_records.read_records(spark, paths, opts, work or WorkFolder(spark, "csv-lines"))
    found = csv_records.headers(records, opts)
    if schema is not None:
        if CORRUPT not in schema.fieldNames():
            schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
        expected = [n.lower() for n in schema.fieldNames() if n != CORRUPT]
        for file, names in found.items():
            if [n.lower() for n in names] != expected:
                raise ValueError(f"the header of {file} differs from the stored schema: {list(names)}")
        return _parse(records, schema, opts)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in sorted(found.items()):
        layouts.setdefault(names, []).append(file)
    if not layouts:
        return _parse(records, _string_schema([]), opts)
    alone = len(layouts) == 1
    parsed = [_parse(records if alone else records.where(F.col("file").isin(same)), _string_schema(names), opts) for names, same in layouts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parsed)


def _parse(records: DataFrame, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    given = {k: v for k, v in options.items() if k not in ("header", "encoding")}
    data = records.where(F.col("record_no") > 0)
    parsed = data.select(F.from_csv("text", fields, given).alias("r"), F.col("file_name").alias("_source_file"), F.col("record_no").alias("_record_no"))
    return parsed.select("r.*", "_source_file", "_record_no")


def stage(records: DataFrame, location: str) -> DataFrame:
    """Write the parse once to Parquet and read it back, for steps that each read all of it:
    quarantine, counts, lineage."""
    records.write.mode("errorifexists").parquet(location)
    return records.sparkSession.read.parquet(location)


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed records without the marker column, quarantined file_name + raw_record)."""
    good = records.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = records.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_source_file").alias("file_name"), F.col(CORRUPT).alias("raw_record")
    )
    return good, bad


def write_quarantine(bad: DataFrame, location: str) -> int:
    """Write quarantined records as JSON lines, unless there are none; returns their number."""
    count = bad.count()
    if count:
        bad.write.mode("overwrite").json(location)
    log.info("%d records quarantined at %s", count, location)
    return count


def quarantine_counts(records: DataFrame) -> DataFrame:
    """Per file: records read, well-formed and quarantined (records = well_formed + quarantined)."""
    return records.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(CORRUPT).isNull()).alias("well_formed"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("quarantined"),
    )


def stamp_lineage(df: DataFrame, run_id: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Adds ``_ingest_timestamp`` (the given clock, else the query's current time; one
    value per call), ``_ingest_source_file`` (bare file name) and ``_ingest_run_id``."""
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns(
        {
            "_ingest_timestamp": ts,
            "_ingest_source_file": F.col("_source_file"),
            "_ingest_run_id": F.lit(run_id),
        }
    )


def head_sample(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` parsed records of each file (malformed ones count); 0 keeps all."""
    return records if n == 0 else records.where(F.col("_record_no") <= n)
