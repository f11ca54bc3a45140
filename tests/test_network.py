"""Network analyses against plain-Python versions over the same stored graph."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from filingweave import tasks
from filingweave.operators import algorithms
from filingweave.operators.algorithms import bfs_hops, connected_components, follow_parents, pagerank
from filingweave.operators.graph import PropertyGraph, edge_rows, merge_links, merge_sightings, node_rows
from filingweave.plans import stored
from filingweave.plans.stored import HUB
from support import duck, rows, shuffled_rows

STORED_GRAPH_SQL = """
WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY label, uid ORDER BY loaded_at DESC, load_batch DESC) rn
    FROM graph_nodes) WHERE rn = 1
), edges AS (
  SELECT DISTINCT ON (uid) * FROM graph_edges ORDER BY uid
)
SELECT e.uid, e.relation, e.startnode, e.endnode, e.ratio, e.loaded_at
FROM edges e
WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 1) AND n.uid = e.startnode)
  AND EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 3) AND n.uid = e.endnode)
"""

NODES_SQL = """
SELECT DISTINCT label, uid, name FROM (
  SELECT *, row_number() OVER (PARTITION BY label, uid ORDER BY loaded_at DESC, load_batch DESC) rn
  FROM graph_nodes) WHERE rn = 1
"""


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def graph(sf):
    return duck(sf, STORED_GRAPH_SQL), duck(sf, NODES_SQL)


def _union_find_groups(edges, nodes):
    companies = {uid for label, uid, _ in nodes if label == "company"}
    parent = {c: c for c in companies}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, rel, s, e, _, _ in edges:
        if rel == "company_shareholderof_company":
            a, b = find(s), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in companies:
        members[find(c)].append(c)
    return members


def test_corporate_groups_match_union_find(spark, sf, graph):
    members = _union_find_groups(*graph)
    expected = []
    for group in members.values():
        for c in group:
            expected.append((c, min(group), len(group)))
    got = rows(tasks.corporate_groups(spark, sf))
    assert sorted(got) == sorted(expected)


def test_hops_from_hub_match_bfs(spark, sf, graph):
    edges, nodes = graph
    start = [uid for label, uid, name in nodes if label == "company" and name == HUB]
    adj = defaultdict(set)
    for _, rel, s, e, _, _ in edges:
        if rel in ("company_supplierof_company", "company_customerof_company",
                   "company_shareholderof_company"):
            adj[s].add(e)
    dist = {u: 0 for u in start}
    queue = deque(start)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = dict(rows(tasks.hops_from_hub(spark, sf)))
    assert got == dist
    assert len(got) > 1


def test_trade_pagerank_matches_power_iteration(spark, sf, graph):
    edges, _ = graph
    links = {(s, e) for _, rel, s, e, _, _ in edges
             if rel in ("company_supplierof_company", "company_customerof_company")}
    nodes = sorted({u for pair in links for u in pair})
    n = len(nodes)
    out = defaultdict(list)
    for s, e in links:
        out[s].append(e)
    rank = {u: 1.0 / n for u in nodes}
    for _ in range(2000):
        dangling = sum(rank[u] for u in nodes if not out[u])
        new = {u: 0.15 / n + 0.85 * dangling / n for u in nodes}
        for s, targets in out.items():
            for e in targets:
                new[e] += 0.85 * rank[s] / len(targets)
        delta = sum(abs(new[u] - rank[u]) for u in nodes)
        rank = new
        if delta < 1e-15:
            break
    got = dict(rows(tasks.trade_pagerank(spark, sf)))
    assert set(got) == set(rank)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for u, r in rank.items():
        assert abs(got[u] - r) <= 1e-4 * r


def _walk(parents, start):
    seen = [start]
    at = start
    while at in parents and parents[at][0] not in seen:
        at = parents[at][0]
        seen.append(at)
    return at, len(seen) - 1


def test_ultimate_controller_matches_walk(spark, sf, graph):
    edges, _ = graph
    latest = {}
    for uid, rel, s, e, ratio, loaded_at in edges:
        if rel not in ("company_shareholderof_company", "person_shareholderof_company") or s == e:
            continue
        key = (s, e)
        if key not in latest or (loaded_at, uid) > (latest[key][3], latest[key][0]):
            latest[key] = (uid, rel, ratio, loaded_at)
    best = {}
    for (s, e), (uid, rel, ratio, _) in latest.items():
        if ratio is None or ratio < 20:
            continue
        cand = (-ratio, s)
        if e not in best or cand < best[e][0]:
            best[e] = (cand, s, rel.split("_")[0])
    parents = {child: (s, label) for child, (_, s, label) in best.items()}
    labels = {s: label for s, label in parents.values()}
    expected = []
    for child in parents:
        last, depth = _walk(parents, child)
        if depth >= 1:
            expected.append((child, last, labels.get(last, "company"), depth))
    got = rows(tasks.ultimate_controller(spark, sf))
    assert sorted(got) == sorted(expected)


def test_components_of_small_graph(spark):
    # A chain, a star around a hub, a cycle, a self-loop and an isolated node.
    pairs = [("b", "c"), ("c", "d"), ("d", "e"), ("h", "x1"), ("h", "x2"), ("h", "x3"),
             ("p", "q"), ("q", "r"), ("r", "p"), ("s", "s")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    names = sorted({u for p in pairs for u in p} | {"z"})
    vertices = spark.createDataFrame([(u,) for u in names], "uid string")
    got = dict(rows(connected_components(vertices, edges)))
    assert got == {"b": "b", "c": "b", "d": "b", "e": "b", "h": "h", "x1": "h", "x2": "h",
                   "x3": "h", "p": "p", "q": "p", "r": "p", "s": "s", "z": "z"}


def test_bfs_and_pagerank_on_small_graph(spark):
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("d", "a")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    start = spark.createDataFrame([("a",)], "uid string")
    assert dict(rows(bfs_hops(edges, start))) == {"a": 0, "b": 1, "c": 1}
    ranks = dict(rows(pagerank(edges)))
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    assert ranks["c"] > ranks["b"] > ranks["d"]


def test_parent_walk_stops_before_a_loop(spark):
    parents = spark.createDataFrame(
        [("a", "b", "company"), ("b", "c", "company"), ("c", "b", "company"), ("d", "p", "person")],
        "child string, parent string, parent_label string")
    got = {r[0]: (r[1], r[2], r[3]) for r in rows(follow_parents(parents))}
    assert got == {"a": ("c", "company", 2), "b": ("c", "company", 1),
                   "c": ("b", "company", 1), "d": ("p", "person", 1)}


def test_group_trade_exposure_matches_groups(spark, sf, graph):
    edges, nodes = graph
    group = {c: min(g) for g in _union_find_groups(edges, nodes).values() for c in g}
    sums = defaultdict(lambda: [0, 0, None, 0.0])
    for _, rel, s, e, ratio, _ in edges:
        if rel not in ("company_supplierof_company", "company_customerof_company"):
            continue
        role = "supplier" if rel.startswith("company_supplierof") else "customer"
        acc = sums[(e, role)]
        acc[0] += 1
        inside = group[s] == group[e]
        acc[1] += inside
        if ratio is not None:
            acc[2] = (acc[2] or 0.0) + ratio
            if inside:
                acc[3] += ratio
    got = rows(tasks.group_trade_exposure(spark, sf).groupBy("uid", "role").agg(
        F.sum("edges"), F.sum("group_edges"), F.sum("total_ratio"), F.sum("group_ratio")))
    assert len(got) == len(sums)
    for uid, role, n, inside, total, in_group in got:
        exp = sums[(uid, role)]
        assert (n, inside) == (exp[0], exp[1])
        assert (total is None) == (exp[2] is None)
        if total is not None:
            assert math.isclose(total, exp[2], rel_tol=1e-9)
        assert math.isclose(in_group, exp[3], rel_tol=1e-9, abs_tol=1e-9)


def test_pagerank_that_does_not_converge_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(edges, max_iter=2)


def test_node_and_edge_rows_keep_further_properties(spark):
    people = spark.createDataFrame([("u1", "Ann", "f")], "uid string, name string, sex string")
    node = node_rows("person", people).first()
    assert (node["uid"], node["label"], node["name"], node["sex"]) == ("u1", "person", "Ann", "f")
    links = spark.createDataFrame([("e1", "u1", "u2", 7)], "uid string, startnode string, endnode string, votes int")
    edge = edge_rows("person_legalof_company", links).first()
    assert (edge["relation"], edge["startnode"], edge["votes"]) == ("person_legalof_company", "u1", 7)


def test_pagerank_iterations_carry_only_nodes_that_still_gain(spark, monkeypatch):
    """Made-up trade: 500 suppliers of a ring of three companies, which alone need many iterations."""
    pairs = [(f"s{i:03d}", "abc"[i % 3]) for i in range(500)] + [("a", "b"), ("b", "c"), ("c", "a")]
    kept, cut = [], algorithms._cut
    monkeypatch.setattr(algorithms, "_cut", lambda df: kept.append(cut(df)) or kept[-1])
    ranks = dict(rows(pagerank(spark.createDataFrame(pairs, "src string, dst string"))))
    assert len(ranks) == 503 and math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    assert math.isclose(sum(ranks[u] for u in "abc"), 1 - 500 * ranks["s000"], rel_tol=1e-9)
    assert len(kept) > 20
    assert sum(df.count() for df in kept) < 5 * len(pairs)


def test_subgraph_shuffles_only_the_edges_it_returns(spark):
    """Made-up graph: 3,000 edges between twenty companies, five of them around the one asked for."""
    loaded = dt.datetime(2020, 1, 1)
    nodes = spark.createDataFrame(
        [("company", f"u{i:02d}", f"name {i}", 1, loaded) for i in range(20)] + [("company", "u01", "old name 0", 0, dt.datetime(2019, 1, 1))],
        "label string, uid string, name string, load_batch long, loaded_at timestamp_ntz")
    ends = [(f"u{1 + i % 19:02d}", f"u{1 + i % 17:02d}") for i in range(2995)] + [("u00", f"u{i:02d}") for i in range(4)] + [("u05", "u00")]
    edges = spark.createDataFrame([(f"e{i:04d}", "company_supplierof_company", *pair) for i, pair in enumerate(ends)],
                                  "uid string, relation string, startnode string, endnode string")
    found = stored.subgraph(nodes, edges, "name 0")
    assert shuffled_rows(found) < 500
    got = rows(found)
    assert sorted(uid for kind, _, uid in got if kind == "edge") == [f"e{i:04d}" for i in range(2995, 3000)]
    assert sorted(uid for kind, _, uid in got if kind == "node") == ["u00", "u01", "u02", "u03", "u05"]
    assert rows(stored.subgraph(nodes, edges, "old name 0")) == []


def test_stored_edges_of_a_relation_are_selected_before_the_shuffle(spark):
    """Made-up graph: 1,000 edges of one relation, ten of another."""
    nodes = spark.createDataFrame([("company", "u", 1, dt.datetime(2020, 1, 1))],
                                  "label string, uid string, load_batch long, loaded_at timestamp_ntz")
    edges = spark.createDataFrame(
        [(f"e{i}", "company_supplierof_company" if i < 1000 else "company_customerof_company", "u", "u") for i in range(1010)],
        "uid string, relation string, startnode string, endnode string")
    asked = PropertyGraph.from_stored(nodes, edges).edges.filter("relation = 'company_customerof_company'")
    assert shuffled_rows(asked) < 100 and len(rows(asked)) == 10


def test_merging_shuffles_each_node_and_link_once(spark):
    """300 nodes and 300 edges made up for the test, seen once each."""
    loaded = dt.datetime(2020, 1, 1)
    nodes = spark.createDataFrame([("company", f"u{i}", "name", 1, loaded) for i in range(300)],
                                  "label string, uid string, name string, load_batch long, loaded_at timestamp_ntz")
    edges = spark.createDataFrame([(f"e{i}", "company_supplierof_company", f"u{i}", "u0", None, 1, loaded) for i in range(300)],
                                  "uid string, relation string, startnode string, endnode string, reportdate string, load_batch long, loaded_at timestamp_ntz")
    assert shuffled_rows(merge_sightings(nodes, ["name"])) == 300
    assert shuffled_rows(merge_links(edges)) == 300
