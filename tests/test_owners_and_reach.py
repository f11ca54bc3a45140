"""Final owners and reach estimates against plain-Python versions, on small graphs made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from filingweave import tasks
from filingweave.operators import algorithms
from filingweave.operators.graph import PropertyGraph
from filingweave.plans import network


def _solved(held: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    """Shares of final owners from the linear system ``shares = direct + inner * shares``."""
    ends = {dst for _, dst in held}
    fed, more = set(), {dst for src, dst in held if src not in ends}
    while more:  # nodes that no owner reaches have no shares, and would make the system singular
        fed |= more
        more = {dst for src, dst in held if src in fed} - fed
    order = sorted(fed)
    owners = sorted({src for src, _ in held} - ends)
    inner = np.array([[held.get((src, dst), 0.0) for src in order] for dst in order]).reshape(len(order), len(order))
    direct = np.array([[held.get((src, dst), 0.0) for src in owners] for dst in order]).reshape(len(order), len(owners))
    system = np.hstack([np.eye(len(order)) - inner, direct])
    for i in range(len(order)):  # elimination; fractions sum to 1 at most, so the diagonal never vanishes
        row = system[i] / system[i, i]
        system -= system[:, i:i + 1] * row
        system[i] = row
    shares = system[:, len(order):]
    return {(owners[j], order[i]): shares[i, j] for i in range(len(order)) for j in range(len(owners)) if shares[i, j] > 0}


def _shares(spark, held: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    frame = spark.createDataFrame([(*pair, w) for pair, w in held.items()], "src string, dst string, weight double")
    return {(r["src"], r["dst"]): r["weight"] for r in algorithms.absorbed_shares(frame).collect()}


def test_shares_solve_the_linear_system(spark):
    """A random graph, a long chain, a ring that holds nearly all of itself, and one that no owner reaches."""
    rng = random.Random(5)
    held = {(f"n{rng.randrange(20):02d}", f"n{i:02d}"): rng.uniform(0.05, 0.3) for i in range(12) for _ in range(3)}
    held = {pair: w for pair, w in held.items() if pair[0] != pair[1]}
    held |= {(f"c{i:02d}", f"c{i + 1:02d}"): 1.0 for i in range(40)}
    held |= {("r1", "r2"): 1.0, ("r2", "r3"): 1.0, ("r3", "r1"): 0.9999, ("o", "r1"): 0.0001}
    held |= {("x", "y"): 1.0, ("y", "x"): 1.0, ("y", "z"): 0.5, ("o", "z"): 0.5}
    found, expected = _shares(spark, held), _solved(held)
    assert {pair for pair, w in expected.items() if w > 1e-5} <= set(found) <= set(expected)
    assert all(abs(found[pair] - expected[pair]) < 1e-5 for pair in found)
    assert found["o", "r3"] == pytest.approx(1.0, abs=1e-5) and found["o", "z"] == pytest.approx(0.5)


def test_traces_are_not_followed_unless_they_matter(spark):
    """Small parts are dropped down a chain, but not in a ring, where they add up to all of it."""
    held = {("t0", "t1"): 1e-4, ("t1", "t2"): 1e-4, ("t2", "t3"): 1e-4, ("r1", "r2"): 1.0, ("r2", "r1"): 0.995, ("o", "r1"): 0.005}
    frame = spark.createDataFrame([(*pair, w) for pair, w in held.items()], "src string, dst string, weight double")
    found = {(r["src"], r["dst"]): r["weight"] for r in algorithms.absorbed_shares(frame, least=0.01).collect()}
    assert found == pytest.approx({("t0", "t1"): 1e-4, ("o", "r1"): 1.0, ("o", "r2"): 1.0}, abs=1e-6)


@pytest.mark.parametrize("held", [{}, {("a", "b"): 1.0, ("b", "a"): 1.0}])
def test_nobody_owns_anything(spark, held):
    assert _shares(spark, held) == {}


EDGE = "uid string, relation string, startnode string, endnode string, ratio double, loaded_at timestamp_ntz"


def test_which_holdings_count(spark):
    """Later loads win, self-holdings and odd ratios don't count, and ratios over 100 are scaled down."""
    import datetime as dt

    first, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    company, person = "company_shareholderof_company", "person_shareholderof_company"
    rows = [("1", company, "a", "b", 90.0, first), ("2", company, "a", "b", 60.0, later), ("3", person, "p", "b", 90.0, first),
            ("4", company, "a", "a", 50.0, first), ("5", company, "b", "c", 50.0, first), ("6", company, "q", "c", float("nan"), first),
            ("7", company, "s", "c", -3.0, first), ("8", company, "t", "c", None, first), ("9", person, "p", "c", 4.0, first)]
    graph = PropertyGraph(spark.createDataFrame([], "uid string, label string"), spark.createDataFrame(rows, EDGE))
    found = {(r["company"], r["owner"], r["owner_label"]): r["share"] for r in network.beneficial_owners(graph).collect()}
    assert found == pytest.approx({("b", "a", "company"): 40.0, ("b", "p", "person"): 60.0, ("c", "a", "company"): 20.0, ("c", "p", "person"): 34.0})


@pytest.mark.parametrize("steps", [0, 1, 3])
def test_reach_is_near_the_exact_count(spark, steps):
    """A hub with thousands of neighbours, a loop, repeated links, and a node without links."""
    links = [("hub", f"n{i}") for i in range(6000)] + [("a", "b"), ("b", "a"), ("a", "b"), ("b", "hub"), ("n1", "a"), ("n2", "n3")]
    ahead: dict[str, set[str]] = {}
    for src, dst in links:
        ahead.setdefault(src, set()).add(dst)
    nodes = {n for link in links for n in link} | {"alone"}
    exact = {}
    for node in nodes:
        seen = new = {node}
        for _ in range(steps):
            new = {dst for n in new for dst in ahead.get(n, ())} - seen
            seen = seen | new
        exact[node] = len(seen)
    found = algorithms.reach_estimates(spark.createDataFrame([(n,) for n in nodes], "uid string"),
                                       spark.createDataFrame(links, "src string, dst string"), steps).collect()
    assert {r["uid"] for r in found} == nodes and len(found) == len(nodes)
    assert all(abs(r["reached"] - exact[r["uid"]]) <= 0.05 * exact[r["uid"]] for r in found)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_owners_of_stored_companies(spark, data_root, size):
    graph = tasks._stored(spark, f"{data_root}/{size}")
    held: dict[tuple[str, str], float] = {}
    for r in network.holdings(graph).collect():
        if r["ratio"] is not None and 0 < r["ratio"] < float("inf"):
            held[r["startnode"], r["endnode"]] = r["ratio"]
    totals: dict[str, float] = {}
    for (_, dst), ratio in held.items():
        totals[dst] = totals.get(dst, 0.0) + ratio
    expected = {(dst, src): 100 * w for (src, dst), w in _solved(
        {pair: ratio / max(totals[pair[1]], 100.0) for pair, ratio in held.items()}).items()}
    found = {(r["company"], r["owner"]): r["share"] for r in network.beneficial_owners(graph).collect()}
    assert {pair for pair, share in expected.items() if share >= 5.001} <= set(found)
    assert found and all(abs(share - expected[pair]) < 0.001 for pair, share in found.items())
