"""Building, gating and publishing the Gold star; reconciling row counts through the layers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators import cleanse
from paystar.operators import dimensional as dims
from paystar.operators.quality import DataQualityError, Expectation, load_suite, run_suite
from paystar.plans.incremental import CUTOFF
from paystar.plans.quality_jobs import CLOCK, RUN_ID, run_gate
from paystar.plans.silver import build_silver, conformed_payments, silver
from paystar.sources import tables
from paystar.sources.catalog import EXPECTATIONS, read_payments, read_table
from paystar.sources.scratch import fresh_dir, materialize, work_folder
from paystar.sources.settings import SMALL_SCANS, unless_set

GOLD_ORDER = ("dim_recipient", "dim_manufacturer", "dim_nature", "dim_date", "fact_payment")
PARTITIONS = {"fact_payment": ("program_year",)}

#: The file that names the published tables.
STAR = "_star.json"

#: Every key of the fact needs a row in its dimension.
GOLD_REFERENCES = tuple(
    Expectation("references", (key,), accepted=(dimension,), check_no=i)
    for i, (key, dimension) in enumerate(
        {"recipient_sk": "dim_recipient", "manufacturer_sk": "dim_manufacturer", "nature_sk": "dim_nature", "date_sk": "dim_date"}.items()
    )
)


def build_entities(silver_df: DataFrame, entities: Sequence[str] = GOLD_ORDER) -> dict[str, DataFrame]:
    """The requested Gold entities in order; an unknown name is an error, raised before
    anything is built."""
    unknown = [n for n in entities if n not in dims.GOLD_BUILDERS]
    if unknown:
        raise ValueError(f"unknown Gold entities {unknown}; known: {list(dims.GOLD_BUILDERS)}")
    return {name: dims.GOLD_BUILDERS[name](silver_df) for name in entities}


def build_and_publish_gold(
    silver_df: DataFrame,
    gold_root: str,
    checks: Sequence[Expectation],
    log_path: str,
    run_id: str,
    checked_at: dt.datetime,
    entities: Sequence[str] = GOLD_ORDER,
    compact: bool = False,
    fail_on_error: bool = True,
    suite: str = "gold_fact",
) -> DataFrame:
    """Write every entity to a new folder, gate the fact with ``checks`` (results logged first as
    ``suite``), and only then publish all entities at once.

    One small file names the published tables, so readers see the old star or the new one, whole.
    A failed gate raises and leaves it untouched. Keys may refer to the dimensions built with the
    fact, or else to those published before. Returns one row per entity with its row count.
    """
    spark = silver_df.sparkSession
    folder = f"run-{uuid.uuid4().hex}"
    counts = []
    for name, df in build_entities(silver_df, entities).items():
        staged = f"{gold_root}/{folder}/{name}"
        # Dimensions sort Silver before their shuffle; the fact is a plain copy.
        with unless_set(spark, {} if name in PARTITIONS else SMALL_SCANS):
            tables.write_table(df, staged, partition_by=PARTITIONS.get(name))
        if compact:
            tables.compact_table(spark, staged)
        counts.append((name, tables.read_table(spark, staged).count()))
    star = (tables.read_pointer(spark, f"{gold_root}/{STAR}") or {}) | {name: f"{folder}/{name}" for name in entities}
    if "fact_payment" in entities:
        built = {name: tables.read_table(spark, f"{gold_root}/{at}") for name, at in star.items()}
        results = run_suite(built["fact_payment"], checks, run_id=run_id, pipeline=suite, checked_at=checked_at, references=built)
        run_gate(results, log_path, fail_on_error)
    tables.replace_pointer(spark, f"{gold_root}/{STAR}", star)
    return spark.createDataFrame(counts, "table_name string, rows long")


def gold_star_build(spark: SparkSession, source_dir: str, gold_root: str | None = None) -> DataFrame:
    """Build, gate and publish the star from Silver; one row per entity with its row count."""
    gold_root = gold_root or fresh_dir(spark, "gold")
    checks = load_suite(read_table(spark, source_dir, EXPECTATIONS), "gold_fact")
    staged_silver = materialize(silver(spark, source_dir), "silver")
    return build_and_publish_gold(staged_silver, gold_root, checks, f"{gold_root}/_quality_log", RUN_ID, CLOCK)


def gold_referential_check(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF, gold_root: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Publish the dimensions of the loads before ``cutoff``, then check the fact of all loads against
    them. The fact is published only if each of its keys has a row; returns the logged results."""
    gold_root = gold_root or fresh_dir(spark, "gold")
    log_path = f"{gold_root}/_quality_log"
    conformed = conformed_payments(*read_payments(spark, source_dir))
    with work_folder(spark, "silver-states") as work:
        earlier = work.store(build_silver(conformed.where(F.col("_ingest_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))))
        build_and_publish_gold(earlier, gold_root, [], log_path, RUN_ID, CLOCK, GOLD_ORDER[:-1])
        try:
            build_and_publish_gold(
                build_silver(conformed), gold_root, GOLD_REFERENCES, log_path, RUN_ID, CLOCK, ["fact_payment"], suite="gold_references"
            )
        except DataQualityError:
            if fail_on_error:
                raise
    return tables.read_table(spark, log_path)


def gold_reference_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the reference gate logs, whether or not it would stop a run."""
    return gold_referential_check(spark, source_dir, fail_on_error=False)


def reconciliation(general: DataFrame, research: DataFrame) -> DataFrame:
    """Row counts per layer: sources, Silver in/out, deleted, superseded and each Gold table.

    All measures are single-row aggregates stacked in one plan. The ranked versions
    (tombstones included) are written once, so Silver and every Gold count read them
    instead of repeating the version ranking.
    """
    conformed = conformed_payments(general, research)
    ranked = materialize(cleanse.latest_version(conformed, keep_deletions=True), "silver-state")
    current = cleanse.prepare_payments(ranked.where(~F.col("_is_deletion")).drop("_is_deletion"))

    def measure(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("measure"), "rows")

    parts = [
        measure("source:general_payments", general),
        measure("source:research_payments", research),
        measure("silver_in", conformed),
        ranked.agg(
            F.count_if(~F.col("_is_deletion")).alias("silver_out"), F.count_if(F.col("_is_deletion")).alias("deleted")
        ).select(F.inline(F.array(
            F.struct(F.lit("silver_out").alias("measure"), F.col("silver_out").alias("rows")),
            F.struct(F.lit("deleted").alias("measure"), F.col("deleted").alias("rows")),
        ))),
    ]
    parts += [measure(f"gold:{name}", df) for name, df in build_entities(current).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = materialize(out, "reconciliation")
    totals = out.groupBy().pivot("measure", ["silver_in", "silver_out", "deleted"]).agg(F.first("rows"))
    superseded = totals.select(
        F.lit("superseded").alias("measure"),
        (F.col("silver_in") - F.col("silver_out") - F.col("deleted")).alias("rows"),
    )
    return out.unionByName(superseded).select("measure", F.col("rows").cast("bigint").alias("rows"))


def row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source, into and out of Silver, superseded, deleted, and per Gold table."""
    general, research = read_payments(spark, source_dir)
    return reconciliation(general, research)


def published_star(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The published Gold tables under ``gold_root``, for reports that read the
    star (each scan reads only the columns and program-year partitions a report uses)."""
    star = tables.read_pointer(spark, f"{gold_root}/{STAR}") or {}
    return {name: tables.read_table(spark, f"{gold_root}/{at}") for name, at in star.items()}
