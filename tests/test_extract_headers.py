"""Extract files are read under their own headers, or under a stored schema."""

from __future__ import annotations

from pyspark.sql import types as T

from paystar.sources import extracts


def test_each_file_is_checked_against_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n2\n")
    (tmp_path / "b.csv").write_text("name,id,city\ny,3,z\nw,4\n")
    paths = [str(tmp_path / f) for f in ("a.csv", "b.csv")]
    records = extracts.stage(extracts.csv_scan(spark, paths), str(tmp_path / "staged"))
    good, bad = extracts.split_quarantine(records)
    assert sorted(tuple(r) for r in good.select("id", "name", "city").collect()) == [("1", "x", None), ("3", "y", "z")]
    assert sorted(tuple(r) for r in bad.collect()) == [("a.csv", "2"), ("b.csv", "w,4")]
    assert extracts.write_quarantine(bad, str(tmp_path / "bad")) == 2
    assert extracts.write_quarantine(bad.limit(0), str(tmp_path / "none")) == 0
    assert not (tmp_path / "none").exists()


def test_stored_schema_types_the_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    extracts.store_schema(spark, schema, str(tmp_path / "schema"))
    stored = extracts.stored_schema(spark, str(tmp_path / "schema"))
    assert stored == schema
    read = extracts.csv_scan(spark, [str(tmp_path / "a.csv")], schema=stored)
    assert [tuple(r) for r in read.select("id", "name").collect()] == [(1, "x")]
