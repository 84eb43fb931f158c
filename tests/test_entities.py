"""Connected components: against a recursive-SQL closure and a brute-force union-find."""

from __future__ import annotations

import pytest

from paystar.operators.graph import connected_components
from paystar.plans import entities, entities_sql
from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows

CASES = [
    ("recipient_entity_resolution", entities.recipient_entity_resolution, entities_sql.RECIPIENT_ENTITY_RESOLUTION_SQL),
    ("manufacturer_id_clusters", entities.manufacturer_id_clusters, entities_sql.MANUFACTURER_ID_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_chain_star_and_isolated_nodes(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s000", f"s{i:03d}") for i in range(1, 40)] + [("s039", "t1")]
    edges = chain + star + [("z9", "z1"), ("z1", "z9"), ("q", "q")]
    nodes = sorted({x for e in edges for x in e} | {"lonely"})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    ).collect()
    assert {r["node_id"]: r["component_id"] for r in got} == _union_find(nodes, edges)


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

edge_lists = st.lists(
    st.tuples(st.integers(0, 25).map(lambda i: f"n{i:02d}"), st.integers(0, 25).map(lambda i: f"n{i:02d}")),
    min_size=0, max_size=40,
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(edge_lists, st.lists(st.integers(0, 30).map(lambda i: f"n{i:02d}"), max_size=5))
def test_random_graphs_match_union_find(spark, edges, extra_nodes):
    nodes = sorted({x for e in edges for x in e} | set(extra_nodes))
    if not nodes:
        return
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string") if edges else spark.createDataFrame([], "a string, b string"),
    ).collect()
    assert {r["node_id"]: r["component_id"] for r in got} == _union_find(nodes, edges)
