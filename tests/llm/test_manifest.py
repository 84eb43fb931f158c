"""Hash trees: witnesses against a tree built level by level."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from paystar.llm import jobs, manifest
from paystar.llm.text import LOWER, UPPER
from tests.llm.corpus import SCHEMA, documents


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it, level by level."""
    nodes, at, steps = digests, list(range(len(digests))), [[] for _ in digests]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            steps[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [H(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], steps


def _expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of rows (doc_id, text, lang, source, n_chars)."""
    trees: dict = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        changed = text.translate(str.maketrans(UPPER, LOWER)) if text is not None else None
        tampered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0
        original = _leaf(doc_id, source, lang, n_chars, text)
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, original, _leaf(doc_id, source, lang, n_chars, changed) if tampered else original))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = [_tree([leaf for *_, leaf, _ in sorted(trees[n])]) for n in names]
    root, tops = _tree([subroot for subroot, _ in built])
    out = []
    for name, (subroot, proofs), top in zip(names, built, tops, strict=True):
        for (known, doc_id, leaf, now), own in zip(sorted(trees[name]), proofs, strict=True):
            for before, after in own + top:
                now = H(before, now, after)
            out.append((doc_id if known else None, leaf, subroot, root, H(*(b + a for b, a in own + top)), now, now == root))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_manifest_equals_a_tree_built_level_by_level(spark, tmp_path):
    rows = documents(count=90) + [(1000 + i, "Aa", f"l{i}", "s", 2, 1, "r", None, 7) for i in range(9)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert _sorted(map(tuple, got)) == _sorted(_expected(rows))
    assert {r.verified for r in got} == {True, False}


def test_a_single_leaf_is_the_root(spark):
    only = spark.createDataFrame([("x", 1, "d" * 64)], "tree string, n int, leaf string")
    (got,) = manifest.witnessed(only, "tree", ["n"]).collect()
    assert (got.subroot, got.root, got.witness) == ("d" * 64, "d" * 64, [])
    assert manifest.witnessed(only.limit(0), "tree", ["n"]).count() == 0


@pytest.mark.parametrize("levels", [1, 2])
def test_block_roots_are_appended_like_nodes(spark, levels):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    root, steps = _tree([H(str(i)) for i in range(1000)])
    got = manifest.witnessed(leaves, "tree", ["id"], block_levels=levels).select("row.id", "witness", "root", "subroot").collect()
    assert {r.id: [tuple(s) for s in r.witness] for r in got} == dict(enumerate(steps))
    assert {(r.root, r.subroot) for r in got} == {(root, root)}
