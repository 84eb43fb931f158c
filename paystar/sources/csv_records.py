"""CSV files as one row per record, read by many tasks each.

A quoted field may hold line breaks, so whether a line begins a record depends on the quotes
before it, and Spark reads such files in one task. Here a file is read as lines, in as many splits as
Spark likes. Each split counts, from its own beginning, the lines with an odd number of quotes
and the records that begin under either assumption: that it starts outside a quoted field, or
inside one. Adding up one row per split then tells which holds, and numbers all records.
Only lines of records with line breaks are brought together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.sources.scratch import WorkFolder

_LINES = "value string, file string, file_name string, split long, line long, odd boolean, turns long, outside long, inside long"


def _quotes(lines: pa.Array, quote: str, escape: str) -> np.ndarray:
    """Quotes per line that are not escaped. A doubled quote counts twice, which changes nothing."""
    found = pc.count_substring(lines, quote)
    if escape != quote:
        lines = pc.replace_substring(lines, escape * 2, "")
        found = pc.subtract(pc.count_substring(lines, quote), pc.count_substring(lines, escape + quote))
    return found.to_numpy(zero_copy_only=False)


def _count_turns(batches: Iterator[pa.RecordBatch], quote: str, escape: str) -> Iterator[pa.RecordBatch]:
    """Numbers the lines of each split and counts what came before each of them."""
    current, carried = None, np.zeros(4, np.int64)
    for batch in batches:
        lines, files, splits = batch.column(0), batch.column(1), batch.column(3).to_numpy()
        codes = files.dictionary_encode().indices.to_numpy()
        odd = _quotes(lines, quote, escape) % 2 == 1
        filled = pc.binary_length(lines).to_numpy(zero_copy_only=False) > 0
        counts = np.empty((4, len(batch)), np.int64)
        cuts = np.flatnonzero((np.diff(splits) != 0) | (np.diff(codes) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start == end:
                continue
            here = (files[int(start)].as_py(), int(splits[start]))
            if here != current:
                current, carried = here, np.zeros(4, np.int64)
            part = slice(start, end)
            turns = carried[1] + np.cumsum(odd[part]) - odd[part]
            begins = [filled[part] & (turns % 2 == state) for state in (0, 1)]
            steps = np.stack([np.ones(end - start, bool), odd[part], *begins]).astype(np.int64)
            sums = carried[:, None] + np.cumsum(steps, axis=1)
            counts[:, part] = sums - steps
            carried = sums[:, -1]
        line, turns, outside, inside = map(pa.array, counts)
        yield pa.RecordBatch.from_arrays([*batch.columns, line, pa.array(odd), turns, outside, inside], [c.split()[0] for c in _LINES.split(", ")])


def read_records(spark: SparkSession, paths: Sequence[str], options: Mapping[str, str], work: WorkFolder) -> DataFrame:
    """One row per record: ``file`` (its path), ``file_name``, ``record_no`` (0 for the header) and ``text``.

    Empty lines between records are skipped. Lines end in ``\\n`` or ``\\r\\n``. A quote that is never
    closed makes the rest of its file one record. The lines are stored in ``work`` first, because
    splits may be cut differently when a file is read again.
    """
    quote, escape = options.get("quote", '"'), options.get("escape", '"')
    reader = spark.read.option("lineSep", "\n")
    if "encoding" in options:
        reader = reader.option("encoding", options["encoding"])
    lines = reader.text(list(paths)).select(
        F.regexp_replace("value", r"\r\z", "").alias("value"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
    )
    lines = work.store(lines.mapInArrow(lambda batches: _count_turns(batches, quote, escape), _LINES))

    filled = F.col("value") != ""
    totals = lines.groupBy("file", "split").agg(
        F.count_if("odd").alias("turns"),
        F.count_if(filled & (F.col("turns") % 2 == 0)).alias("outside"), F.count_if(filled & (F.col("turns") % 2 == 1)).alias("inside"),
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    opened = totals.withColumn("opened", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2 == 1)
    records = F.when(F.col("opened"), F.col("inside")).otherwise(F.col("outside"))
    splits = opened.withColumn("records", records).select("file", "split", "opened", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"))

    placed = lines.join(splits, ["file", "split"])
    quoted = F.col("opened") != (F.col("turns") % 2 == 1)
    number = F.col("before") + F.when(F.col("opened"), F.col("inside")).otherwise(F.col("outside")) - quoted.cast("int")
    placed = placed.select("file", "file_name", "split", "line", "value", (quoted | F.col("odd")).alias("broken"), number.alias("record_no"))
    whole = placed.where(~F.col("broken") & filled).select("file", "file_name", "record_no", F.col("value").alias("text"))
    pieces = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = placed.where("broken").groupBy("file", "file_name", "record_no").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("text"))
    return whole.unionByName(joined)


def headers(records: DataFrame, options: Mapping[str, str]) -> dict[str, tuple[str, ...]]:
    """The column names of each file, by its path. Empty names become ``_c`` and their place;
    those that repeat get their place added."""
    out = {}
    for file, text in records.where(F.col("record_no") == 0).select("file", "text").collect():
        (names,) = csv.reader([text.removeprefix("\ufeff")], delimiter=options.get("sep", ","), quotechar=options.get("quote", '"'))
        lower = [n.lower() for n in names]
        out[file] = tuple(
            f"_c{i}" if not name else f"{name}{i}" if lower.count(name.lower()) > 1 else name for i, name in enumerate(names)
        )
    return out
