"""Withdrawing a load equals building Silver without it, and loading it again brings all back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from paystar.plans.incremental import upsert_silver
from paystar.plans.silver import conformed_payments, silver
from paystar.plans.star_build import published_star
from paystar.plans.withdrawal import  load_withdrawal
from paystar.plans.withdrawal_sql import LOAD_WITHDRAWAL_SQL
from paystar.sources import tables
from tests.conftest import duck
from tests.frames import assert_same_rows

CLOCK = dt.datetime(2026, 1, 1)


def _effects(before, after):
    """What differs between two Silver tables, payment by payment."""
    old, new = ({r["payment_id"]: r["_ingest_timestamp"] for r in s.collect()} for s in (before, after))
    out = set()
    for key in old.keys() | new.keys():
        if key not in new:
            out.add((key, "removed", old[key], None))
        elif key not in old:
            out.add((key, "revived", None, new[key]))
        elif old[key] != new[key]:
            out.add((key, "restored", old[key], new[key]))
    return out


def test_effects_of_the_landed_load(spark, sf0001):
    assert_same_rows(load_withdrawal(spark, sf0001), duck(sf0001), LOAD_WITHDRAWAL_SQL)


def test_rows_are_deleted_from_their_partitions_only(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [("a", None), ("b", None), ("c", ""), ("d", "x/y"), ("e", "x/y"), ("f", "z")]
    tables.write_table(spark.createDataFrame(rows, "id string, part string"), path, partition_by=["part"])
    untouched = {f for f in tables.data_files(spark, path) if f.split("/part=")[1].startswith("z")}
    tables.delete_rows(spark, path, F.col("id").isin("a", "c", "d"))
    assert {tuple(r) for r in tables.read_table(spark, path).collect()} == {("b", None), ("e", "x/y"), ("f", "z")}
    assert untouched <= set(tables.data_files(spark, path))
