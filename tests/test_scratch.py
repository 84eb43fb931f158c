"""Scratch locations come from the session's checkpoint folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from paystar.sources.scratch import fresh_dir, materialize, scratch_root


def test_scratch_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert scratch_root(spark) == configured


def test_fresh_locations_are_new_and_under_the_root(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(scratch_root(spark)) and not os.path.exists(a)


def test_materialize_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    back = materialize(df, "roundtrip")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, None)]
    assert back.schema == df.schema


def test_intermediate_tables_are_written_small(spark):
    files = materialize(spark.range(5), "small").inputFiles()
    written = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert {m.row_group(0).column(0).compression for m in written if m.num_row_groups} == {"ZSTD"}
