"""A refresh that loads only landing files that are new or have other content than before.

Bronze and its quarantine have one partition per file, so a republished file replaces exactly its
own records. Silver then ranks again only the payments that old or new records of those files name.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.conform import EXTRACT_COLUMNS, LANDED_TO_SOURCE
from paystar.operators.quality import load_suite, run_suite
from paystar.plans.incremental import realign_silver, start_silver
from paystar.plans.quality_jobs import run_gate
from paystar.plans.refresh import BRONZE, Locations, gate_silver
from paystar.plans.silver import conformed_payments
from paystar.plans.star_build import build_and_publish_gold
from paystar.sources import extracts, landing, tables
from paystar.sources.scratch import work_folder

log = logging.getLogger(__name__)

FILE = "_ingest_source_file"
CONTENT = ("file_name", "size_bytes", "content_fingerprint")


def _kept_by_file(spark: SparkSession, loc: Locations) -> bool:
    """Whether the tables come from this kind of refresh; a full one lays Bronze out differently."""
    found = [tables.current_table(spark, loc.bronze(table)) for table, _ in BRONZE.values()]
    return tables.table_exists(spark, loc.loaded_files) and all(t is None or t.partition_by == (FILE,) for t in found)


def _replace_files(rows: DataFrame, path: str, column: str, files: Sequence[str], started: bool) -> None:
    if started and tables.table_exists(rows.sparkSession, path):
        tables.replace_partitions(rows, path, files)
    else:
        tables.write_table(rows, path, partition_by=[column])


def refresh_changed_files(
    spark: SparkSession, loc: Locations, run_id: str, clock: dt.datetime, expectations: DataFrame | None = None,
    csv_options: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, list[str]]:
    """Bring all layers in line with the landing folder; returns the files loaded, by Bronze table.

    The run's manifest is compared with the files loaded so far by name, size and fingerprint;
    files that are equal are read no further. Records of files that left the folder stay. Gates over
    ``expectations`` are logged and never stop the run.

    Silver and Gold are brought in line before Bronze gives up the old records, and files count as
    loaded only at the end. So a run that was stopped is simply repeated.
    """
    tables.write_table(landing.landing_manifest(spark, loc.landing, run_id), loc.run_manifest(run_id))
    manifest = tables.read_table(spark, loc.run_manifest(run_id)).where(F.col("dataset").isin(*BRONZE))
    started = _kept_by_file(spark, loc)
    loaded = tables.read_table(spark, loc.loaded_files) if started else None
    pending = manifest.join(loaded, [*CONTENT], "left_anti") if started else manifest
    found = landing.catalog(spark, loc.landing).join(pending.select("file_name"), "file_name", "left_semi")
    files = found.select("dataset", "file_name", "path").orderBy("file_name").collect()
    if not files:
        return {}
    changed = {BRONZE[d][0]: [f.file_name for f in files if f.dataset == d] for d in BRONZE}

    with work_folder(spark, "changed-files") as work:
        after, touched, new, bad = {}, {}, {}, {}
        for dataset, (table, _) in BRONZE.items():
            names = changed[table]
            exists = started and tables.table_exists(spark, loc.bronze(table))
            old = tables.read_table(spark, loc.bronze(table)) if exists else None
            if names:
                paths = [f.path for f in files if f.dataset == dataset]
                records = work.store(extracts.csv_scan(spark, paths, (csv_options or {}).get(dataset), work=work))
                good, bad[table] = extracts.split_quarantine(records)
                new[table] = extracts.stamp_lineage(good, run_id, clock).drop("_source_file", "_record_no")
            after[table], touched[table] = old, new.get(table)
            if names and old is not None:
                of_files = F.col(FILE).isin(names)
                after[table] = old.where(~of_files).unionByName(new[table], allowMissingColumns=True)
                touched[table] = old.where(of_files).unionByName(new[table], allowMissingColumns=True)
            elif names:
                after[table] = new[table]

        conformed = conformed_payments(*after.values(), EXTRACT_COLUMNS)
        if started:
            realign_silver(spark, loc.silver, conformed, conformed_payments(*touched.values(), EXTRACT_COLUMNS).select("payment_id"))
        else:
            start_silver(conformed, loc.silver)
        silver = tables.read_table(spark, loc.silver)
        checks = [] if expectations is None else load_suite(expectations, "gold_fact")
        if expectations is not None:
            gate_silver(silver, expectations, loc.quality_log, run_id, clock, fail_on_error=False)
        build_and_publish_gold(silver, loc.gold, checks, loc.quality_log, run_id, clock, fail_on_error=False)
        for table in new:
            _replace_files(new[table], loc.bronze(table), FILE, changed[table], started)
            _replace_files(bad[table], loc.quarantine(table, "by_file"), "file_name", changed[table], started)

    if expectations is not None:
        for table, suite in BRONZE.values():
            if table in new:
                rows = tables.read_table(spark, loc.bronze(table))
                results = run_suite(rows, load_suite(expectations, suite), run_id=run_id, pipeline=suite, checked_at=clock, aliases=LANDED_TO_SOURCE)
                run_gate(results, loc.quality_log, fail_on_error=False)
    now = manifest.select(*CONTENT)
    known = loaded.join(now, "file_name", "left_anti").unionByName(now) if started else now
    tables.write_table(known, loc.loaded_files)
    log.info("run %s loaded %s", run_id, changed)
    return {table: names for table, names in changed.items() if names}
