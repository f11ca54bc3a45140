"""Circular holdings and failure cascades against plain-Python versions, on small graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from filingweave.operators import algorithms


def _reach(edges: set[tuple[str, str]], start: str) -> set[str]:
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in edges if a == at} - seen
        seen |= new
        todo += new
    return seen


def _ring(names: list[str]) -> list[tuple[str, str]]:
    return list(zip(names, [*names[1:], names[0]], strict=True))


@pytest.mark.parametrize("in_a_task", [500_000, 0])
def test_components_of_rings(spark, monkeypatch, in_a_task):
    monkeypatch.setattr(algorithms, "TASK_LINKS", in_a_task)
    rng = random.Random(2)
    edges = {*_ring([f"l{k:02d}" for k in range(25)]), *_ring(["n1", "n2", "n3"]), *_ring(["n3", "n4", "n5", "n6"]), *_ring(["p", "q"]),
             ("l03", "t1"), ("t1", "t2"), ("t2", "t3"), ("s1", "s2"), ("s2", "l05"), ("l07", "n1"), ("x", "x"), ("x", "p"),
             *((f"r{rng.randrange(14):02d}", f"r{rng.randrange(14):02d}") for _ in range(22))}
    nodes = {n for e in edges for n in e}
    reach = {n: _reach(edges, n) for n in nodes}
    expected = {n: min(m for m in reach[n] if n in reach[m]) for n in nodes if any(n in reach[m] for m in reach[n] - {n})}
    rows = [*edges, ("p", "q"), ("p", "q")]
    found = algorithms.strong_components(spark.createDataFrame(rows, "src string, dst string").repartition(3)).collect()
    assert {r["uid"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_no_links_have_no_components(spark):
    assert algorithms.strong_components(spark.createDataFrame([], "src string, dst string")).isEmpty()


def test_failures_spread_round_by_round(spark):
    """A loop, a tie at the threshold, losses of two kinds that don't add up, and one that comes too late to matter."""
    links = [("a", "b", "x", 10.0), ("a", "b", "x", 5.0), ("b", "c", "x", 20.0), ("c", "a", "y", 40.0), ("c", "b", "y", 1.5),
             ("a", "d", "x", 14.0), ("c", "d", "y", 14.0), ("b", "e", "x", 7.5), ("c", "e", "x", 7.5), ("d", "f", "x", 99.0)]
    failed, lost, number = {"a": 0}, {}, 0
    while number in failed.values():
        for src, dst, kind, weight in links:
            if failed.get(src) == number:
                lost[dst, kind] = lost.get((dst, kind), 0) + weight
        number += 1
        failed |= {node: number for (node, _), weight in lost.items() if weight >= 15 and node not in failed}
    frame = spark.createDataFrame(links, "src string, dst string, kind string, weight double")
    found = algorithms.cascade(frame, spark.createDataFrame([("a",)], "uid string"), 15.0).collect()
    assert {r["uid"]: r["round"] for r in found} == failed == {"a": 0, "b": 1, "c": 2, "e": 3}
    assert {(r["uid"], kind): weight for r in found for kind, weight in (r["lost"] or {}).items()} == {
        key: weight for key, weight in lost.items() if key[0] in failed}
