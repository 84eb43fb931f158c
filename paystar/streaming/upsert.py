"""Maintain Silver from a stream of Bronze rows, one upsert per micro-batch.

Bronze files arriving in the input folders are read with Structured Streaming and
conformed row by row, and each micro-batch is merged into the
Silver table with :func:`paystar.plans.incremental.upsert_silver`. Rows may
arrive in any order: a late older version changes nothing and a remembered
tombstone keeps a deleted payment deleted. Progress is checkpointed, and merging a batch twice
changes nothing, so one that is replayed after a restart does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paystar.operators.conform import conform_general, conform_research, union_sources
from paystar.plans.incremental import start_silver, upsert_silver, versions_path
from paystar.sources import tables


def silver_stream_upsert(
    spark: SparkSession,
    general_dir: str,
    research_dir: str,
    general_schema: T.StructType,
    research_schema: T.StructType,
    silver_path: str,
    checkpoint_path: str,
    files_per_trigger: int | tuple[int, int] | None = None,
) -> DataFrame:
    """Process every file available in the two input folders into the table at ``silver_path``.

    A micro-batch takes all new files, or ``files_per_trigger`` of each folder (a pair: of the general and of the
    research folder)."""
    limits = files_per_trigger if isinstance(files_per_trigger, tuple) else (files_per_trigger,) * 2
    general, research = (
        spark.readStream.schema(schema).options(**({} if limit is None else {"maxFilesPerTrigger": limit})).parquet(folder)
        for schema, limit, folder in zip((general_schema, research_schema), limits, (general_dir, research_dir), strict=True)
    )
    prepared = union_sources([conform_general(general), conform_research(research)])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.table_exists(spark, versions_path(silver_path)):
            upsert_silver(spark, silver_path, batch)
        else:
            start_silver(batch, silver_path)

    query = (
        prepared.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_table(spark, silver_path)
