"""Vector operators and URL rules against brute force."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import functions as F

from paystar.llm import jobs
from paystar.llm.text import LOWER, UPPER
from paystar.llm.top_k import _best, top_k
from paystar.llm.url_filter import judge_urls
from paystar.llm.vector_near_dups import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links int, node string"


def _vectors():
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.normal(size=(30, 12)):
        for _ in range(rng.integers(1, 12)):
            rows.append((centre + rng.normal(scale=0.15, size=12)).astype(np.float32).tolist())
    rows += [rows[0]] * 5 + [rows[9][:-1], None, [], [0.0] * 12, [None] * 12, [math.nan] * 12, [math.inf] * 12, [-0.0, *[0.0] * 11]]
    return [(i, r, 0, None, "n") for i, r in enumerate(rows)] + [(None, rows[2], 0, None, "n"), (7, rows[3], 0, None, "n")]


def _used(rows):
    return [i for i, r in enumerate(rows) if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def test_near_vectors_match_all_pairs(spark):
    rows = _vectors()
    used = _used(rows)
    full = np.zeros((len(rows), 12))
    for i in used:
        full[i, : len(rows[i][1])] = rows[i][1]
    norms = np.linalg.norm(full, axis=1)
    unit = full / np.where(norms, norms, 1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.9).select("row.vec_id", "row.embedding", "n_links", "component_id").collect()
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got)
    assert 0.9 * near.sum() <= found <= near.sum()
    alone = {r.vec_id for r in got if r.n_links == 0}
    assert {i for i in range(len(rows)) if norms[i] == 0} <= alone
    assert all(r.component_id == r.vec_id for r in got if r.n_links == 0)


def test_dense_groups_keep_all_links(spark):
    rng = np.random.default_rng(5)
    group = rng.normal(size=64) + rng.normal(scale=0.28, size=(2_600, 64))
    vecs = np.concatenate([group, rng.normal(size=(400, 64))])
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = near.sum(axis=1) - 1
    assert 0.5 < near[:2_600, :2_600].mean() < 1
    got = near_vectors(spark.createDataFrame(list(enumerate(vecs.tolist())), "vec_id long, embedding array<double>"), 0.9)
    assert {r.vec_id: r.n_links for r in got.select("row.vec_id", "n_links").collect()} == dict(enumerate(want.tolist()))


def test_top_k_matches_all_products(spark):
    rows = _vectors()
    used = _used(rows)
    whole = np.zeros((len(rows), 12), np.int64)
    for i in used:
        whole[i, : len(rows[i][1])] = np.floor(np.array(rows[i][1], np.float64) * 1024)
    got = top_k(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 4, 1024).collect()
    for q in (i for i in used if rows[i][0] is not None and rows[i][0] % 10 == 0):
        scores = whole @ whole[q]
        best = sorted((-scores[i], rows[i][0] is not None, rows[i][0] or 0) for i in used if i != q)[:4]
        mine = sorted((r["rank"], -r.score, r.vec_id is not None, r.vec_id or 0) for r in got if r.query_id == rows[q][0])
        assert [r[1:] for r in mine] == best


def test_lists_are_read_until_outsiders_cannot_qualify():
    rng = np.random.default_rng(5)
    for vectors in (rng.integers(-50, 50, (700, 6)), np.floor(1000 * rng.pareto(1.0, (700, 6))).astype(np.int64), np.ones((9, 3), np.int64)):
        queries = np.vstack([vectors[:150], np.zeros_like(vectors[:1]), -vectors[:5]])
        for big in (1, 1 << 40):
            found = _best(vectors * big, queries * big, 11)
            for q, (rows, scores, _) in zip(queries, found, strict=True):
                products = vectors @ q
                least = np.sort(products)[-min(11, len(products))]
                assert set(np.flatnonzero(products >= least)) <= set(rows.tolist())
                assert [int(s) for s in scores] == [int(products[r]) * big * big for r in rows]
            if vectors.max() > 1000:
                assert min(share for *_, share in found) < 1


def test_vectors_of_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_vectors(nothing, 0.9).count() == 0
    assert top_k(nothing, F.lit(True), 3, 1024).count() == 0


def test_huge_components_have_exact_scores(spark):
    rows = [(0, [1e9, 1.0]), (1, [1e9, 0.0]), (2, [-1e9, 3.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5, 1).collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 10**18), (2, 3 - 10**18)]


RULES = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/1", "allow"), ("com/é", "block")]


def _judge(url, rules=RULES):
    """Host, path, rule and verdict by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = host.translate(str.maketrans(UPPER, LOWER))
    fits = [(len(k), k, v) for k, v in rules if ("." + host).endswith("." + k.split("/")[0]) and path.startswith("/" + k.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules_match_trying_each(spark):
    hosts = ["a.org", "A.ORG", "www.a.org", "ba.org", "org", ".org", "b.com", "a.org:80", "", "x.é.com"]
    paths = ["", "/", "/x/", "/x/12", "/x", "/é/1", "/x/?a=/x/1", "#/x/1", "//x/1", "/x/\n1"]
    urls = [f"{s}{h}{p}" for s in ("http://", "", "a://b://") for h in hosts for p in paths] + [None, "", "http://a.org/" + "x" * 20_000]
    pages = spark.createDataFrame([(i % 50, u, "h", "r") for i, u in enumerate(urls)], "page_id int, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "key string, verdict string")
    got = judge_urls(pages, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == _judge(r.url)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_of_the_job(spark, tmp_path):
    """These rules, spelled out again here, decide on the pages of a corpus."""
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    hosts, paths = ["example.org", "www.Example.org", "other.org", "a.com", "com", "a.net"], ["", "/en/", "/en/12", "/es/x", "/fr/1", "/de/1", "/de"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "example.org/en/1"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in jobs.url_rules(spark, str(tmp_path)).collect()}
    assert got == {i: _judge(u, rules) for i, u in enumerate(urls)}
