"""Edge cases of the operators on small rows built here, plus plan-shape checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paystar.functions import company_name_norm, hash_key, parse_amount, parse_int, parse_mdy_date
from paystar.operators import cleanse
from paystar.operators.conform import PAYMENT_COLUMNS
from paystar.sources import extracts


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_amounts_round_half_away_and_reject_other_text(spark):
    got = _one(spark, parse_amount, ["12.345", "-12.345", "1,200.00", "99999999999999999", " 7 ", "n/a", "", None, "5.", ".5"])
    assert [None if g is None else str(g) for g in got] == [
        "12.35", "-12.35", None, None, "7.00", None, None, None, None, None,
    ]


def test_dates_need_exact_month_day_year(spark):
    got = _one(spark, parse_mdy_date, ["01/05/2024", "1/5/2024", "02/30/2024", "2024-01-05", "n/a", None])
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None]


def test_integers_are_whole_and_in_range(spark):
    assert _one(spark, parse_int, [" 2024 ", "+3", "-1", "1.0", "n/a", "99999999999", ""]) == [2024, 3, -1, None, None, None, None]


def test_recipient_key_fallback_order(spark):
    rows = [("P1", "H1", "N1"), (None, "H1", "N1"), ("  ", " ", "N1"), (None, None, None), ("", None, " 7")]
    df = spark.createDataFrame(rows, "p string, h string, n string")
    got = [r[0] for r in df.select(cleanse.recipient_key("p", "h", "n")).collect()]
    assert got == ["PHYS:P1", "HOSP:H1", "NPI:N1", "UNKNOWN", "NPI: 7"]


@pytest.mark.parametrize(
    "name,norm",
    [
        ("Acme USA, LLC", "ACME"),
        ("  acme inc.  ", "ACME"),
        ("Borealis Pharma LP", "BOREALIS PHARMA"),
        ("BOREALIS PHARMA, L.P.", "BOREALIS PHARMA"),
        ("Cobalt Corporation", "COBALT"),
        ("Dune-Lyon U.S. LLC", "DUNE-LYON"),
        ("Ember, LLC.", "EMBER, LLC."),
        ("Fjord Co., Ltd.", "FJORD CO."),
        ("Gale Corp.", "GALE CORP."),
        (None, None),
    ],
)
def test_company_name_norm_one_ordered_pass(spark, name, norm):
    assert _one(spark, company_name_norm, [name]) == [norm]


def test_hash_key_of_null(spark):
    got = _one(spark, hash_key, [None])
    assert got == ["7ace431cb61584cb9b8dc7ec08cf38ac0a2d649660be86d349fb43108b542fa4"]


SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == '_ingest_timestamp' else 'string'}" for c in PAYMENT_COLUMNS)


def _version(pid, change, ts, year="2024", amount="1.00", run="r"):
    values = {c: None for c in PAYMENT_COLUMNS}
    values.update(payment_id=pid, payment_category="GENERAL", change_type=change, _ingest_timestamp=ts,
                  program_year=year, amount_usd=amount, _ingest_run_id=run)
    return tuple(values[c] for c in PAYMENT_COLUMNS)


T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)


def test_latest_version_cases(spark):
    rows = [
        _version("a", "NEW", T1), _version("a", "delete", T2),          # newest is a deletion: gone
        _version("b", "DELETE", T1), _version("b", "NEW", T2),          # newer version outranks a deletion: kept
        _version("c", None, T1),                                        # NULL change type: kept
        _version("d", "CHANGED", T1, year="2024"), _version("d", "CHANGED", T1, year=" 2025"),  # later year wins
        _version("e", "CHANGED", T1, amount="5.00"), _version("e", "DELETE", T1, amount="5.00"),  # tied: deletion wins
        _version("f", " DELETE", T2),                                   # padded text is not a deletion
    ]
    got = {r["payment_id"]: r for r in cleanse.latest_version(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == ["b", "c", "d", "f"]
    assert got["b"]["change_type"] == "NEW" and got["d"]["program_year"] == " 2025"


def test_latest_version_tie_is_independent_of_input_order(spark):
    rows = [_version("x", "CHANGED", T1, amount=a, run=r) for a in ("3.00", "1.00", "2.00") for r in ("r1", "r2")]
    winners = set()
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, SCHEMA).repartition(3)
        winners.add(tuple(cleanse.latest_version(df).select("amount_usd", "_ingest_run_id").first()))
    assert len(winners) == 1


def _silver_rows(spark, rows):
    cols = "recipient_key string, payment_date date, payment_id string, recipient_type string, recipient_npi string, " \
           "recipient_first_name string, recipient_last_name string, recipient_specialty string, recipient_city string, " \
           "recipient_state string, teaching_hospital_id string, teaching_hospital_name string"
    return spark.createDataFrame(rows, cols)


def test_peer_filter_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("ACME INC.",), ("  acme inc. ",), (None,), ("ACME  INC.",)], "m string")
    peers = spark.createDataFrame([("Acme Inc.",)], "peer_name string")
    assert sorted(r[0] for r in cleanse.peer_filter(df, "m", peers).collect()) == ["  acme inc. ", "ACME INC."]
    assert cleanse.peer_filter(df, "m", spark.createDataFrame([], "peer_name string")).count() == 4
    assert cleanse.peer_filter(df, "m", ["acme inc."]).count() == 2
    assert cleanse.peer_filter(df, "m", peers, enabled=False).count() == 4


def test_csv_quotes_newlines_and_wrong_widths(spark, tmp_path):
    # Made up for the test: quoted comma, quoted line break, doubled quote, empty field, short and long rows.
    text = 'A,B,C\n1,"x, y",3\n2,"line\nbreak",3\n3,"say ""hi""",\n4,short\n5,a,b,c\n'
    p = tmp_path / "OP_DTL_GNRL_PGYR2024_P06302025_06162025.csv"
    p.write_text(text)
    staged = extracts.stage(extracts.csv_scan(spark, [str(p)]), str(tmp_path / "staged"))
    good, bad = extracts.split_quarantine(staged)
    assert sorted((r["A"], r["B"], r["C"]) for r in good.collect()) == [
        ("1", "x, y", "3"), ("2", "line\nbreak", "3"), ("3", 'say "hi"', None),
    ]
    assert sorted(r["raw_record"] for r in bad.collect()) == ["4,short", "5,a,b,c"]
    numbered = staged.orderBy("_record_no").collect()
    assert [r["A"] for r in numbered] == ["1", "2", "3", "4", "5"]


def test_reordered_headers_are_read_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("B,A\n3,4\n")
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    rows = extracts.csv_scan(spark, paths).select("_source_file", "A", "B").collect()
    assert sorted(tuple(r) for r in rows) == [("a.csv", "1", "2"), ("b.csv", "4", "3")]
    stored = extracts.header_schema(spark, paths)
    with pytest.raises(ValueError, match="b.csv differs"):
        extracts.csv_scan(spark, paths, schema=stored)


def _history_brute_force(rows):
    out, by_key = [], {}
    for k, spec, d, pid in rows:
        by_key.setdefault(k, []).append((d, pid, spec))
    for k, items in by_key.items():
        items.sort()
        runs = []
        for d, pid, spec in items:
            if not runs or runs[-1][1] != spec:
                runs.append((d, spec))
        for i, (d, spec) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            out.append((k, i + 1, spec, d, nxt - dt.timedelta(days=1) if nxt else None, nxt is None))
    return sorted(out, key=str)


def test_history_with_one_hot_key_matches_brute_force(spark):
    from paystar.operators.history import attribute_history

    rnd = random.Random(3)
    specs = ["A", "B", None]
    rows = [("HOT", rnd.choice(specs), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 40)), f"{i:05d}") for i in range(600)]
    rows += [(f"K{i % 7}", rnd.choice(specs), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 40)), f"x{i:04d}") for i in range(80)]
    df = spark.createDataFrame(rows, "k string, spec string, d date, pid string").repartition(5)
    got = attribute_history(df, "k", "spec", ["d", "pid"], "d").collect()
    assert sorted((tuple(r) for r in got), key=str) == _history_brute_force(rows)


def test_csv_read_under_a_stored_schema_or_as_strings(spark, tmp_path):
    from pyspark.sql import types as T

    csv_path = tmp_path / "OP_DTL_GNRL_PGYR2024_P06302025_06162025.csv"
    csv_path.write_text("A,B\n1,x\n2,y\n")
    schema = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("B", T.StringType())])
    stored = tmp_path / "schema.json"
    stored.write_text(schema.json())
    assert extracts.stored_schema(spark, str(tmp_path / "missing.json")) is None
    assert extracts.stored_schema(spark, None) is None
    got = extracts.stored_schema(spark, str(stored))
    assert got == schema
    typed = extracts.csv_scan(spark, [str(csv_path)], schema=got)
    assert typed.schema["A"].dataType == T.IntegerType() and sorted(r["A"] for r in typed.collect()) == [1, 2]
    plain = extracts.csv_scan(spark, [str(csv_path)], schema=extracts.stored_schema(spark, None))
    assert plain.schema["A"].dataType == T.StringType()


def test_union_skips_absent_sources_and_needs_one(spark):
    from paystar.operators.conform import union_sources

    a = spark.createDataFrame([("1", "x")], "id string, a string")
    b = spark.createDataFrame([("2", "y")], "id string, b string")
    out = union_sources([a, None, b])
    assert out.columns == ["id", "a", "b"] and sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", None, "y")]
    assert union_sources([None, a]).count() == 1
    with pytest.raises(ValueError):
        union_sources([None, None])


def test_unknown_gold_entity_is_an_error(spark):
    from paystar.plans.star_build import build_entities

    with pytest.raises(ValueError):
        build_entities(spark.createDataFrame([], "payment_id string"), ["dim_recipient", "dim_unknown"])
