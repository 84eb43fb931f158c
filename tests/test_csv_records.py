"""Large CSV files are read in splits, and records that span lines stay whole."""

from __future__ import annotations

import csv
import io
import random

import pytest

from paystar.sources import extracts
from paystar.sources.csv_records import read_records
from paystar.sources.scratch import WorkFolder

# Made up for the test: fields with quotes, commas, line breaks and blanks.
FIELDS = ['plain', 'a, b', 'say ""hi""', 'two\nlines', 'blank\n\nline', '""\n""', '', ' ', 'é\nü\n', '\n"",""\n']


def _text(rng: random.Random, records: int, ending: str = "\n") -> str:
    lines = ["id,name,note"]
    for i in range(records):
        # Most records fit on a line, as in real extracts; some files have none, some have many that don't.
        name, note = rng.choices(FIELDS, k=2) if rng.random() < 0.3 else ("x" * rng.randrange(40), "y")
        lines.append(f'{i},"{name}","{note}"' if rng.random() > 0.05 else f'{i},"{name}"')
        if rng.random() < 0.05:
            lines.append("")
    return ending.join(lines) + ending * rng.randrange(2)


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes, so that small files are read by many tasks."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_split_files_give_the_records_of_a_plain_parse(spark, tmp_path, small_splits):
    rng = random.Random(4)
    want = []
    for i in range(6):
        text = _text(rng, rng.choice([0, 3, 200]), "\r\n" if i == 5 else "\n")
        with open(tmp_path / f"f{i}.csv", "w", newline="") as f:
            f.write(text)
        header, *rows = [r for r in csv.reader(io.StringIO(text.replace("\r\n", "\n"), newline="")) if r]
        want += [(f"f{i}.csv", n, len(r) == 3, *((v or None) for v in r)) if len(r) == 3 else (f"f{i}.csv", n, False) for n, r in enumerate(rows, 1)]
    scanned = extracts.csv_scan(spark, [str(tmp_path / f"f{i}.csv") for i in range(6)])
    assert scanned.rdd.getNumPartitions() > 1
    got = []
    for r in scanned.collect():
        place = (r["_source_file"], r["_record_no"])
        got.append((*place, True, *((v or None) for v in (r["id"], r["name"], r["note"]))) if r[extracts.CORRUPT] is None else (*place, False))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_file_is_read_by_several_tasks(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text(_text(random.Random(1), 300))
    work = WorkFolder(spark, "lines")
    read_records(spark, [str(tmp_path / "a.csv")], extracts.CSV_OPTIONS, work)
    assert spark.read.parquet(f"{work.location}/t1").select("split").distinct().count() > 5


def test_escaped_quotes_and_separators_of_ones_own(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a;b\n1;"x \\" y\nz"\n2;"\\\\"\n3;w\n')
    got = extracts.csv_scan(spark, [str(tmp_path / "a.csv")], {"sep": ";", "escape": "\\"}).orderBy("_record_no").select("a", "b").collect()
    assert [tuple(r) for r in got] == [("1", 'x " y\nz'), ("2", "\\"), ("3", "w")]


def test_repeated_and_empty_names_in_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffx,X,,y\n1,2,3,4\n")
    assert extracts.csv_scan(spark, [str(tmp_path / "a.csv")]).columns[:4] == ["x0", "X1", "_c2", "y"]


def test_files_without_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("a,b\n")
    assert extracts.csv_scan(spark, [str(tmp_path / "empty.csv")]).count() == 0
    scanned = extracts.csv_scan(spark, [str(tmp_path / "empty.csv"), str(tmp_path / "header.csv")])
    assert scanned.count() == 0 and scanned.columns[:2] == ["a", "b"]
