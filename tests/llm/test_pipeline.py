"""Stages of the corpus pipeline, one by one and together."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.corpus import SCHEMA, documents

#: Names that the stages could use inside.
CLASHING = ["_id", "_kept", "_hash", "_copy", "kept_id", "copies", "found", "fp", "root", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, *CLASHING) for r in documents()]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in CLASHING)).repartition(3)


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:-1])
def test_stages_keep_columns_and_whole_rows(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    rows, before = got.collect(), docs.collect()
    assert rows and all([r[c] for c in CLASHING] == CLASHING for r in rows)
    left, had = Counter((r.doc_id, r.text) for r in rows), Counter((r.doc_id, r.text) for r in before)
    if name == "language":
        assert set(left) == {k for k in had if any(c.isalpha() for c in k[1] or "")} and left <= had
    if name == "line dedup":
        assert sum(left.values()) == len(before) and all(r.n_chars == len(r.text or "") for r in rows)
    if name == "near duplicates":
        assert left < had and max(left.values()) == 1
    if name == "mix":
        assert set(left) <= set(had)


def test_tokens_decode_to_the_text(spark, docs):
    got = Counter((r.doc_id, r.text) for r in pipeline.encoded(spark, docs, "").collect())
    assert got == Counter((r.doc_id, r.text or "") for r in docs.collect())


@pytest.mark.parametrize("rows", [[], documents(count=12)])
def test_whole_pipeline(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert bool(pipeline.run(spark, str(tmp_path)).count()) == bool(rows)
