"""Tables: round trips keep rows and types; partitions, appends, compaction, absence and corruption."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from paystar.plans import gold_sql, star_build, storage, storage_sql
from paystar.sources import tables
from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows

CASES = [
    ("table_overwrite", storage.table_overwrite, storage_sql.TABLE_OVERWRITE_SQL),
    ("table_append", storage.table_append, storage_sql.TABLE_APPEND_SQL),
    ("table_compact", storage.table_compact, storage_sql.TABLE_COMPACT_SQL),
    ("row_reconciliation", star_build.row_reconciliation, gold_sql.ROW_RECONCILIATION_SQL),
    ("gold_star_build", star_build.gold_star_build, gold_sql.GOLD_STAR_BUILD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("year", T.StringType())])


def test_string_partition_column_and_empty_table_keep_their_types(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([("1", "2024"), ("2", None)], SCHEMA), loc, partition_by=["year"])
    back = tables.read_table(spark, loc)
    assert back.schema == SCHEMA
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2024"), ("2", None)]
    empty = str(tmp_path / "e")
    tables.write_table(spark.createDataFrame([], SCHEMA), empty, partition_by=["year"])
    assert tables.read_table(spark, empty).schema == SCHEMA and tables.read_table(spark, empty).count() == 0


def test_overwrite_replaces_rows_and_schema(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([("1", "2024")], SCHEMA), loc)
    tables.write_table(spark.createDataFrame([(7,)], "n int"), loc)
    assert [tuple(r) for r in tables.read_table(spark, loc).collect()] == [(7,)]


def test_missing_path_is_absent_and_corrupt_file_raises(spark, tmp_path):
    assert not tables.table_exists(spark, str(tmp_path / "nothing"))
    with pytest.raises(tables.TableNotFoundError):
        tables.read_table(spark, str(tmp_path / "nothing"))
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"not parquet")  # made up for the test: a deliberately corrupt file
    with pytest.raises(Exception) as err:
        tables.read_table(spark, str(bad)).count()
    assert not isinstance(err.value, tables.TableNotFoundError)


def test_compaction_reduces_files_per_partition(spark, tmp_path):
    folder = data_dir("sf0.01")
    from paystar.sources.catalog import read_payments

    general, _ = read_payments(spark, folder)
    loc = str(tmp_path / "c")
    tables.write_table(general.repartition(16), loc, partition_by=["program_year"])
    before = tables.data_files(spark, loc)
    tables.compact_table(spark, loc)
    after = tables.data_files(spark, loc)

    def per_partition(files):
        out = {}
        for f in files:
            part = [p for p in f.split("/") if p.startswith("program_year=")][0]
            out[part] = out.get(part, 0) + 1
        return out

    b, a = per_partition(before), per_partition(after)
    assert set(a) == set(b) and all(1 <= a[k] <= b[k] for k in a) and sum(a.values()) < sum(b.values())


def test_interrupted_overwrite_leaves_previous_version_readable(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([("1", "2024")], SCHEMA), loc, partition_by=["year"])
    # An overwrite that wrote its data folder but stopped before publishing its commit.
    spark.createDataFrame([("9", "2025")], SCHEMA).write.partitionBy("year").parquet(f"{loc}/data-unpublished")
    assert [tuple(r) for r in tables.read_table(spark, loc).collect()] == [("1", "2024")]


def test_append_keeps_earlier_data_folders(spark, tmp_path):
    loc = str(tmp_path / "t")
    first = tables.write_table(spark.createDataFrame([("1", "2024")], SCHEMA), loc)
    files = set(tables.data_files(spark, loc))
    second = tables.write_table(spark.createDataFrame([("2", "2025")], SCHEMA), loc, mode="append")
    assert second.folders[: len(first.folders)] == first.folders
    assert files <= set(tables.data_files(spark, loc))
    assert sorted(r["id"] for r in tables.read_table(spark, loc).collect()) == ["1", "2"]


def test_partition_filter_reaches_the_scan(spark, tmp_path):
    from pyspark.sql import functions as F

    loc = str(tmp_path / "t")
    rows = [(str(i), str(2020 + i % 4)) for i in range(40)]
    tables.write_table(spark.createDataFrame(rows, SCHEMA), loc, partition_by=["year"])
    df = tables.read_table(spark, loc).where(F.col("year") == "2022")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year#", plan)
    assert sorted(r["id"] for r in df.collect()) == sorted(str(i) for i in range(40) if i % 4 == 2)


def test_reports_on_the_published_star_equal_the_direct_job(spark, tmp_path):
    from paystar.plans import gold
    from paystar.plans.star_build import published_star

    folder = data_dir("sf0.01")
    root = str(tmp_path / "gold")
    star_build.gold_star_build(spark, folder, gold_root=root)
    star = published_star(spark, root)
    from_star = gold.high_scrutiny_spend(star["fact_payment"], star["dim_manufacturer"], star["dim_nature"])
    from tests.frames import spark_rows

    assert spark_rows(from_star) == spark_rows(gold.high_scrutiny_spend_by_manufacturer(spark, folder))


def test_partition_column_keeps_empty_text_and_null_apart(spark, tmp_path):
    loc = str(tmp_path / "t")
    rows = [("1", ""), ("2", None), ("3", "\x01"), ("4", " "), ("5", "2024")]
    tables.write_table(spark.createDataFrame(rows, SCHEMA), loc, partition_by=["year"])
    tables.compact_table(spark, loc)
    assert sorted(tuple(r) for r in tables.read_table(spark, loc).collect()) == rows


def test_a_writer_that_stopped_leaves_the_table_readable(spark, tmp_path):
    loc = tmp_path / "t"
    tables.write_table(spark.createDataFrame([("1", "2024")], SCHEMA), str(loc))
    (loc / f"{tables.POINTER}.unfinished").write_text('{"folders": [')  # made up for the test
    assert [tuple(r) for r in tables.read_table(spark, str(loc)).collect()] == [("1", "2024")]


def test_replaced_partitions_may_become_empty(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([("1", "2023"), ("2", "2024"), ("3", None)], SCHEMA), loc, partition_by=["year"])
    tables.replace_partitions(spark.createDataFrame([("4", "2024")], SCHEMA), loc, ["2023", "2024"])
    assert sorted(r["id"] for r in tables.read_table(spark, loc).collect()) == ["3", "4"]
    tables.replace_partitions(spark.createDataFrame([], SCHEMA), loc, ["2024", "__HIVE_DEFAULT_PARTITION__"])
    assert tables.read_table(spark, loc).count() == 0


def test_star_is_published_at_once_or_not_at_all(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path / "gold")
    star_build.gold_star_build(spark, folder, gold_root=root)
    before = {name: table.count() for name, table in star_build.published_star(spark, root).items()}
    assert sorted(before) == sorted(star_build.GOLD_ORDER)

    def crash(*_):
        raise RuntimeError("stopped while publishing")

    monkeypatch.setattr(tables, "replace_pointer", crash)
    with pytest.raises(RuntimeError):
        star_build.gold_star_build(spark, data_dir("odd"), gold_root=root)
    monkeypatch.undo()
    assert {name: table.count() for name, table in star_build.published_star(spark, root).items()} == before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_gate_keeps_an_orphaned_fact_from_being_published(spark, tmp_path, scale):
    from paystar.operators.quality import DataQualityError

    folder, root = data_dir(scale), str(tmp_path / "gold")
    assert_same_rows(star_build.gold_referential_check(spark, folder, gold_root=root, fail_on_error=False), duck(folder), gold_sql.GOLD_REFERENCES_SQL)
    assert "fact_payment" not in star_build.published_star(spark, root)
    with pytest.raises(DataQualityError):
        star_build.gold_referential_check(spark, folder)


def test_partitioned_write_leaves_the_session_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(0, 3000, 1, 1).selectExpr("id", "id % 3 AS part"), path, partition_by=["part"])
    assert tables.read_table(spark, path).count() == 3000 and len(tables.data_files(spark, path)) == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_small_files_are_compacted(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(0, 3000, 1, 1).selectExpr("id", "id % 3 AS part"), path, partition_by=["part"], rows_per_file=100)
    assert len(tables.data_files(spark, path)) == 30
    tables.compact_table(spark, path)
    assert tables.read_table(spark, path).count() == 3000 and len(tables.data_files(spark, path)) == 3


def test_files_of_tables_are_written_small(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([("1", "2024"), ("2", None)], SCHEMA), loc, partition_by=["year"])
    files = [f.removeprefix("file://") for f in tables.data_files(spark, loc)]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
