"""Shared working folders for jobs that write intermediate tables or checkpoints.

On a cluster the folder must be shared by every executor, so it is taken from the
session's ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh temporary folder (and uses it as its checkpoint directory).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paystar.sources.settings import SMALL_FILES, SMALL_SCANS, unless_set


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="paystar-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing location under the scratch root."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet at ``location`` and return a reader of it."""
    with unless_set(df.sparkSession, SMALL_SCANS | SMALL_FILES):
        df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the scratch root and return a reader of it.

    Used where one job reads the same intermediate several times: every consumer then
    scans the columns it needs from Parquet instead of recomputing the intermediate,
    and the lineage is cut, so a lost executor recomputes from the written files
    rather than from the raw inputs. The files stay for lazily evaluated results;
    intermediates that no result reads belong in a ``work_folder``.
    """
    return write_and_read(df, fresh_dir(df.sparkSession, label))


class WorkFolder:
    """Intermediate tables of one job, under one new folder."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.location = fresh_dir(spark, label)
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return write_and_read(df, os.path.join(self.location, f"t{self._tables}"))


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[WorkFolder]:
    """A new folder for intermediate tables, removed with them when the block ends."""
    folder = WorkFolder(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder.location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
