"""Tables by location: overwrite, append, scan, existence and compaction on Parquet.

Each write puts its rows in a new folder with Spark, and then replaces one small file that names
the table's folders, its schema and its partition columns. Readers follow that file, so an
interrupted write leaves the previous table readable, a string partition column reads back as a
string, and an empty table still reads with its schema. One writer per table is assumed. A plain
Parquet folder without such a file reads as is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.sources.settings import OPEN_PARTITIONS, SMALL_FILES, unless_set

POINTER = "_current.json"

#: Partition folders can't tell empty text from NULL, so text in partition columns gets this prefix
#: where it is empty or begins with it.
_MARK = "\x01"

#: Spark's folder name for rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class TableNotFoundError(FileNotFoundError):
    """The location does not exist."""


@dataclass(frozen=True)
class Table:
    """What a location holds: folders of rows (a partition's own folder after it was replaced)."""

    folders: tuple[str, ...]
    schema: T.StructType
    partition_by: tuple[str, ...]


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only for folders the calling job created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_pointer(spark: SparkSession, path: str) -> dict | None:
    """The small JSON file at ``path``, None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace_pointer(spark: SparkSession, path: str, content: dict) -> None:
    """Write the file aside and rename it, so readers see all of the old one or of the new one."""
    fs, aside = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(aside)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(aside, _fs(spark, path)[1], options)


def current_table(spark: SparkSession, path: str) -> Table | None:
    found = read_pointer(spark, f"{path}/{POINTER}")
    return found and Table(tuple(found["folders"]), T.StructType.fromJson(found["schema"]), tuple(found["partition_by"]))


def _publish(spark: SparkSession, path: str, table: Table) -> Table:
    replace_pointer(spark, f"{path}/{POINTER}", {"folders": table.folders, "schema": table.schema.jsonValue(), "partition_by": table.partition_by})
    return table


def _write_folder(df: DataFrame, path: str, partition_by: Sequence[str], rows_per_file: int = 0) -> str:
    """Write rows to a new folder of the table at ``path``; returns its name."""
    folder = f"data-{uuid.uuid4().hex}"
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    marked = {c: F.when((F.col(c) == "") | F.col(c).startswith(_MARK), F.concat(F.lit(_MARK), c)).otherwise(F.col(c)) for c in texts}
    with unless_set(df.sparkSession, OPEN_PARTITIONS | SMALL_FILES):
        writer = df.withColumns(marked).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    return folder


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None, merge_schema: bool = False,
    rows_per_file: int = 0,
) -> Table:
    """Write ``df`` as a new data folder and publish it.

    ``overwrite`` replaces rows and schema; requested partition columns that the frame
    lacks are ignored. ``append`` adds the folder to the current ones and, with
    ``merge_schema``, lets the schema gain the new columns (older rows read them as NULL).
    ``rows_per_file`` bounds the rows of each file (0: no bound).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    old = current_table(df.sparkSession, path) if mode == "append" else None
    if old is None:
        parts = tuple(c for c in (partition_by or ()) if c in df.columns)
        return _publish(df.sparkSession, path, Table((_write_folder(df, path, parts, rows_per_file),), df.schema, parts))
    extra = [f for f in df.schema if f.name not in old.schema.names]
    if extra and not merge_schema:
        raise ValueError(f"append adds columns {[f.name for f in extra]}; pass merge_schema=True")
    folder = _write_folder(df, path, old.partition_by, rows_per_file)
    return _publish(df.sparkSession, path, Table((*old.folders, folder), T.StructType([*old.schema, *extra]), old.partition_by))


def replace_partitions(df: DataFrame, path: str, values: Sequence[str]) -> Table:
    """Replace the partitions with the given ``values`` by the rows of ``df``, which must belong to
    them. The others stay where they are, so the cost is that of the changed ones. Columns that only
    ``df`` has are added to the schema. The table has one partition column; values are as in its folders'
    names (:data:`NO_VALUE` for NULL)."""
    spark = df.sparkSession
    old = current_table(spark, path)
    (column,) = old.partition_by
    replaced = {f"{column}={v}" for v in values}

    def partitions(folder: str) -> list[str]:
        fs, p = _fs(spark, f"{path}/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return [f"{folder}/{n}" for n in names if n.startswith(f"{column}=")]

    kept = [p for f in old.folders for p in ([f] if "/" in f else partitions(f)) if unquote(p.split("/")[1]) not in replaced]
    new = _write_folder(df, path, old.partition_by)
    schema = T.StructType([*old.schema, *(f for f in df.schema if f.name not in old.schema.names)])
    return _publish(spark, path, Table((*kept, *partitions(new)), schema, old.partition_by))


def delete_rows(spark: SparkSession, path: str, condition: Column) -> None:
    """Delete the rows that meet ``condition``, rewriting only the partitions that hold any."""
    rows = read_table(spark, path)
    (column,) = current_table(spark, path).partition_by
    hit = [r[0] for r in rows.where(condition).select(column).distinct().collect()]
    if hit:
        among = F.coalesce(F.col(column).isin([v for v in hit if v is not None]), F.lit(None in hit))
        names = [NO_VALUE if v is None else f"{_MARK}{v}" if v == "" or str(v).startswith(_MARK) else str(v) for v in hit]
        replace_partitions(rows.where(among & ~F.coalesce(condition, F.lit(False))), path, names)


def _read(spark: SparkSession, path: str, table: Table, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], table.schema)
    reader = spark.read.schema(table.schema)
    roots: dict[str, list[str]] = {}
    for f in folders:
        roots.setdefault(f.split("/")[0], []).append(f"{path}/{f}")
    if table.partition_by:
        rows = [reader.option("basePath", f"{path}/{root}").parquet(*parts) for root, parts in roots.items()]
    else:
        rows = [reader.parquet(*(f"{path}/{f}" for f in folders))]
    out = rows[0]
    for other in rows[1:]:
        out = out.unionByName(other)
    texts = [c for c in table.partition_by if isinstance(table.schema[c].dataType, T.StringType)]
    plain = {c: F.when(F.col(c).startswith(_MARK), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in texts}
    return out.withColumns(plain).select(*table.schema.names)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table; a missing location raises ``TableNotFoundError``
    and any other failure (a corrupt file, a non-table) propagates."""
    if not path_exists(spark, path):
        raise TableNotFoundError(path)
    table = current_table(spark, path)
    return spark.read.parquet(path) if table is None else _read(spark, path, table, table.folders)


def rows_since(spark: SparkSession, path: str, before: Table | None) -> DataFrame | None:
    """Rows appended since the table was ``before`` (None: all rows); None if there are no new ones."""
    now = current_table(spark, path)
    added = [f for f in now.folders if before is None or f not in before.folders] if now else []
    return _read(spark, path, now, added) if added else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """Only a missing location counts as absent."""
    return path_exists(spark, path)


def compact_table(spark: SparkSession, path: str) -> Table:
    """Rewrite the rows as fewer, larger files in a new folder, keeping the partition layout.
    ``rebalance`` lets adaptive execution split a hot partition value over several tasks."""
    table = current_table(spark, path)
    parts = table.partition_by if table else ()
    return write_table(read_table(spark, path).hint("rebalance", *parts), path, partition_by=parts)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The table's Parquet files."""
    return read_table(spark, path).inputFiles()
