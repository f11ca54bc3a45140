"""Node histories, company dossiers and misspelt names against plain-Python versions."""

from __future__ import annotations

import pytest

from filingweave import schemas, tasks
from filingweave.plans import aliases, build, dossiers, history, stored
from filingweave.operators.graph import PropertyGraph
from filingweave.sources.tables import read_graph_edges, read_graph_nodes
from support import assert_same, rows, shuffled_rows


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_history_gives_the_merged_nodes_of_any_time(spark, data_root, size):
    nodes, edges = read_graph_nodes(spark, f"{data_root}/{size}"), read_graph_edges(spark, f"{data_root}/{size}")
    periods = history.node_history(nodes).cache()
    times = sorted({r[0] for r in nodes.select("loaded_at").distinct().collect()})
    columns = ["label", "uid", *schemas.NODE_PROPERTIES]
    for moment in (times[0], times[len(times) // 2], times[-1]):
        graph = history.graph_at(periods, edges, moment)
        until = nodes.filter(nodes["loaded_at"] <= moment)
        assert_same(rows(graph.nodes.select(columns)), rows(stored.merge_nodes(until).select(columns)))
        known = {(r["label"], r["uid"]) for r in until.collect()}
        expected = {r["uid"] for r in edges.collect() if r["loaded_at"] <= moment
                    and {(r["relation"].split("_")[0], r["startnode"]), (r["relation"].split("_")[-1], r["endnode"])} <= known}
        assert sorted(r["uid"] for r in graph.edges.collect()) == sorted(expected)


def test_periods_begin_only_with_changes(spark):
    """A copy, a sighting that adds nothing, a value that is unset and one that returns; made up for the test."""
    sightings = [("2020-01-01", "n", None), ("2020-01-01", "n", None), ("2020-01-02", "n", "x"), ("2020-01-03", "n", None),
                 ("2020-01-04", "n", "y"), ("2020-01-05", "n", "x")]
    empty = spark.createDataFrame([], schemas.STORED_NODES)
    frame = spark.createDataFrame(sightings, "day string, name string, code string").selectExpr(
        "'u' AS uid", "'company' AS label", "name", "code", "1L AS load_batch", "CAST(day AS timestamp_ntz) AS loaded_at")
    found = history.node_history(empty.unionByName(frame, allowMissingColumns=True)).orderBy("valid_from").collect()
    assert [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["code"]) for r in found] == [
        (1, 2, None), (2, 4, "x"), (4, 5, "y"), (5, None, "x")]


def test_dossiers_hold_every_edge_of_a_listed_company(spark, data_root):
    tables = tasks._whole_graph(spark, f"{data_root}/sf0.001")
    names = {(label, r["uid"]): r["name"] for label in build.LABELS for r in tables.nodes[label].collect()}
    listed = {r["uid"]: r for r in tables.nodes["company"].collect() if r["isipo"] == "是"}
    expected = {uid: {name: set() for name in dossiers.LISTS} for uid in listed}

    def add(uid: str, name: str, entry: str) -> None:
        if uid in expected:
            expected[uid][name].add(entry)

    for relation in build.RELATIONS:
        first, kind, last = relation.split("_")
        for r in tables.edges[relation].collect():
            if (first, r["startnode"]) not in names or (last, r["endnode"]) not in names:
                continue
            start, end = names[first, r["startnode"]], names[last, r["endnode"]]
            if kind in ("hasindustryof", "hasproductof"):
                add(r["startnode"], {"hasindustryof": "industries", "hasproductof": "products"}[kind], end)
            elif kind == "shareholderof":
                add(r["endnode"], "holders", start)
                if first == "company":
                    add(r["startnode"], "holdings", end)
            elif kind in ("supplierof", "customerof"):
                add(r["endnode"], "partners", f"{kind[:-2]}:{r['reportdate']}:{r['order']}:{start}")
            else:
                add(r["endnode"], "officers", f"{'法定代表人' if kind == 'legalof' else r['title']}:{start}")
    found = tasks.company_dossiers(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len(listed) and any(r["partners"] for r in found)
    for r in found:
        assert (r["name"], r["code"]) == (listed[r["uid"]]["name"], listed[r["uid"]]["code"])
        assert {name: r[name] for name in dossiers.LISTS} == {
            name: sorted(entries, key=str.encode) for name, entries in expected[r["uid"]].items()}


def test_dossier_of_a_company_without_edges(spark):
    empty = PropertyGraph.empty(spark)
    node = spark.createDataFrame([("u", "company", "n", "是", "1")], "uid string, label string, name string, isipo string, code string")
    [found] = dossiers.company_dossiers(PropertyGraph(node, empty.edges)).collect()
    assert tuple(found) == ("u", "n", "1", [], [], [], [], [], [])


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_names_equal_all_pairs(spark, data_root):
    """Every name of a table, and odd ones made up for the test: empty, doubled letters, letters beyond 16 bits, swaps."""
    odd = ["", "a", "ab", "ba", "aab", "aaab", "AB", "ab ", "ａb", "𠀀b", "𠀁b", "𠀀", "x" * 300, "x" * 301, "x" * 299 + "y"]
    named = [(r["name"], r["isipo"], r["code"]) for r in tasks.company_nodes(spark, f"{data_root}/sf0.001").collect()]
    named += [(name[:-1] + "x", "否", None) for name, _, _ in named[:40]] + [(name, "否", None) for name in odd]
    named += [("listed one", "是", "1"), ("listed two", "是", "2"), ("listed on", "是", "3"), ("listed onf", "否", None)]
    named = list({row[0]: row for row in named}.values())
    frame = spark.createDataFrame([(f"u{i}", *row) for i, row in enumerate(named)], "uid string, name string, isipo string, code string")
    by_length: dict[int, list[int]] = {}
    for i, row in enumerate(named):
        by_length.setdefault(len(row[0]), []).append(i)
    expected = []
    for i, (name, isipo, code) in enumerate(named):
        for j in by_length.get(len(name), []) + by_length.get(len(name) + 1, []):
            other, other_isipo, other_code = named[j]
            if (len(other) > len(name) or i < j) and not isipo == other_isipo == "是" and _one_edit(name, other):
                (a, x), (b, y) = sorted(((name, i), (other, j)), key=lambda pair: pair[0].encode())
                expected.append((a, b, f"u{x}", f"u{y}", code if isipo == "是" else other_code if other_isipo == "是" else None))
    assert len(expected) > 40
    assert_same(rows(aliases.misspelt_names(frame)), expected)


def test_dossiers_gather_entries_before_the_shuffle(spark, tmp_path):
    """One listed company with 2,000 officer edges, made up for the test, all by one person."""
    spark.createDataFrame([("company", "c", "Company", "1", "是"), ("person", "p", "Person", None, None)],
                          "label string, uid string, name string, code string, isipo string").write.parquet(f"{tmp_path}/nodes")
    spark.range(2000).selectExpr(
        "'person_managerof_company' relation", "'p' startnode", "'c' endnode", "string(id) title", "string(null) reportdate",
        "int(null) `order`").coalesce(1).write.parquet(f"{tmp_path}/edges")
    found = dossiers.company_dossiers(PropertyGraph(spark.read.parquet(f"{tmp_path}/nodes"), spark.read.parquet(f"{tmp_path}/edges")))
    assert shuffled_rows(found) < 100
    assert found.first()["officers"] == sorted(f"{i}:Person" for i in range(2000))
