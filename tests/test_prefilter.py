"""Rows told apart before a join, and the settings that hold during a write."""

from __future__ import annotations

from paystar.operators.prefilter import split_possible
from paystar.sources.settings import unless_set


def test_matches_are_all_among_the_possible_rows(spark):
    rows = spark.range(20_000).selectExpr("nullif(cast(id AS string), '7') AS k", "id")
    keys = spark.range(0, 20_000, 10).selectExpr("cast(id AS string) AS k").union(spark.sql("SELECT cast(NULL AS string)"))
    possible, others = split_possible(rows, keys, ["k"])
    found, rest = ({r["id"] for r in side.collect()} for side in (possible, others))
    assert found | rest == set(range(20_000)) and not found & rest
    assert {7, *range(0, 20_000, 10)} <= found and len(found) < 2_200


def test_no_keys_and_no_rows(spark):
    rows = spark.range(5)
    assert [side.count() for side in split_possible(rows, rows.limit(0), ["id"])] == [0, 5]
    assert [side.count() for side in split_possible(rows.limit(0), rows, ["id"])] == [0, 0]


def test_settings_of_the_session_win(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    with unless_set(spark, {name: "8"}):
        assert spark.conf.get(name) == "8"
        with unless_set(spark, {name: "3"}):
            assert spark.conf.get(name) == "8"
    assert spark.conf.get(name, None) is None
