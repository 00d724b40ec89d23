"""Graph jobs against recursive SQL and a brute-force PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from catalens.operators import graph as ops
from catalens.plans import graph as plans
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = {
    "similar_hop_distance": (plans.similar_hop_distance, plans.SIMILAR_HOP_DISTANCE_SQL),
    "better_selling_closure": (plans.better_selling_closure, plans.BETTER_SELLING_CLOSURE_SQL),
    "similar_components": (plans.similar_components, plans.SIMILAR_COMPONENTS_SQL),
    "similar_components_by_group": (plans.similar_components_by_group, plans.SIMILAR_COMPONENTS_BY_GROUP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name):
    job, sql = CASES[name]
    root = data_dir("odd")
    result = job(spark, root)
    cursor = duck_views(root).execute(sql)
    assert result.columns == [d[0] for d in cursor.description]
    assert_same_rows(result.collect(), cursor.fetchall(), name)


def _power_iteration(nodes, links, d=0.85, rounds=400):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    src = np.array([index[s] for s, _ in links], dtype=np.int64)
    dst = np.array([index[t] for _, t in links], dtype=np.int64)
    out = np.bincount(src, minlength=n).astype(float)
    pr = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - d) / n + d * pr[out == 0].sum() / n)
        np.add.at(new, dst, d * pr[src] / out[src])
        pr = new
    return dict(zip(nodes, pr))


def test_pagerank_fixed_point(spark):
    products = spark.createDataFrame(
        [("a",), ("b",), ("c",), ("d",), ("lonely",)], "asin string"
    )
    edges = spark.createDataFrame(
        [("a", 1, "b"), ("a", 2, "c"), ("b", 1, "c"), ("c", 1, "a"), ("c", 2, "c"), ("d", 1, "c"),
         ("d", 2, "c"), ("d", 3, "absent")],
        "asin string, similar_seq int, similar_asin string",
    )
    got = {r.asin: r.pagerank for r in ops.similar_pagerank(products, edges).collect()}
    nodes = ["a", "b", "c", "d", "lonely", "absent"]
    links = sorted({("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "absent")})
    expected = _power_iteration(nodes, links)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, value in expected.items():
        assert abs(got[node] - value) / value < 1e-3, node


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_on_catalogue(spark, folder):
    root = data_dir(folder)
    got = {r.asin: r.pagerank for r in plans.similar_pagerank(spark, root).collect()}
    con = duck_views(root)
    nodes = [r[0] for r in con.execute(
        "SELECT asin FROM products UNION SELECT asin FROM similar_edges UNION SELECT similar_asin FROM similar_edges"
    ).fetchall()]
    links = con.execute(
        "SELECT DISTINCT asin, similar_asin FROM similar_edges WHERE asin <> similar_asin"
    ).fetchall()
    expected = _power_iteration(nodes, links, rounds=200)
    assert set(got) == set(expected)
    worst = max(abs(got[k] - v) / v for k, v in expected.items())
    assert worst < 1e-3


def test_components_small_graph(spark):
    products = spark.createDataFrame([("p",), ("q",), ("z",)], "asin string")
    edges = spark.createDataFrame(
        [("q", 1, "p"), ("x", 1, "y"), ("y", 1, "w"), ("y", 2, "y"), ("y", 2, "y")],
        "asin string, similar_seq int, similar_asin string",
    )
    got = sorted(tuple(r) for r in ops.similar_components(products, edges).collect())
    assert got == [
        ("p", "p", 2), ("q", "p", 2), ("w", "w", 3), ("x", "w", 3), ("y", "w", 3), ("z", "z", 1),
    ]


def test_rounds_carry_numbers_for_names(spark):
    names, pairs = ["a", "b", "c", "alone"], {("a", "b"), ("b", "a"), ("c", "a")}
    nodes, links = ops.numbered_graph(spark.createDataFrame([(x,) for x in names], "node string"), spark.createDataFrame(sorted(pairs), "src string, dst string"))
    name_of = {r.id: r.node for r in nodes.collect()}
    assert sorted(name_of.values()) == sorted(names)
    assert dict(links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert {(name_of[r.src], name_of[r.dst]) for r in links.collect()} == pairs
