"""Estimates against exact counts, and the similarity join against all pairs."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest

from filingweave import tasks
from filingweave.plans.sql_checks import (
    CLEAN_COUNTERPARTIES_SQL, COMPANY_SUPPLIEROF_COMPANY_SQL, CUSTOMER_INFO_SQL, SUPPLIER_INFO_SQL,
)
from filingweave.plans.statistics import similar_supply_bases
from support import duck, rows


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_counts_within_five_percent(spark, sf):
    exact = duck(sf, f"""SELECT role, bgnd, count(*), count(DISTINCT mc)
                         FROM ({CLEAN_COUNTERPARTIES_SQL}) GROUP BY ALL""")
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(tasks.approx_distinct_counterparties(spark, sf))}
    assert set(got) == {(r[0], r[1]) for r in exact}
    for role, bgnd, n, distinct in exact:
        assert got[(role, bgnd)][0] == n
        assert abs(got[(role, bgnd)][1] - distinct) <= 0.05 * distinct


def test_quantiles_within_one_percent_of_rank(spark, sf):
    values = defaultdict(list)
    for role, sql in (("customer", CUSTOMER_INFO_SQL), ("supplier", SUPPLIER_INFO_SQL)):
        for bgnd, bl in duck(sf, f"SELECT bgnd, bl FROM ({sql}) WHERE bl IS NOT NULL"):
            values[(role, bgnd)].append(bl)
    got = {(r[0], r[1]): r[2:] for r in rows(tasks.approx_ratio_quantiles(spark, sf))}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key][0] == n
        for q, value in zip((0.5, 0.9, 0.99), got[key][1:]):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_counterparties_are_exact(spark, sf):
    exact = duck(sf, f"""
        WITH c AS ({CLEAN_COUNTERPARTIES_SQL}),
        f AS (SELECT role, mc, count(*) AS f FROM c GROUP BY ALL),
        n AS (SELECT role, count(*) AS n FROM c GROUP BY ALL)
        SELECT role, mc, f / n FROM f JOIN n USING (role) WHERE f / n >= 0.01""")
    got = {(r[0], r[1]): r[2] for r in rows(tasks.approx_heavy_counterparties(spark, sf))}
    assert set(got) == {(r[0], r[1]) for r in exact}
    for role, mc, share in exact:
        assert abs(got[(role, mc)] - share) < 1e-12
    assert got, "the hub customer group should be heavy"


def _all_pairs(members: dict[str, set], threshold: float) -> dict:
    out = {}
    for a, b in combinations(sorted(members), 2):
        j = len(members[a] & members[b]) / len(members[a] | members[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_similar_supply_bases_match_all_pairs(spark, sf):
    members = defaultdict(set)
    for uid, start, end, *_ in duck(sf, COMPANY_SUPPLIEROF_COMPANY_SQL):
        members[end].add(start)
    members = {c: s for c, s in members.items() if len(s) >= 3}
    expected = _all_pairs(members, 0.5)
    got = {(r[0], r[1]): r[2] for r in rows(tasks.similar_supply_bases(spark, sf))}
    assert set(got) == set(expected)
    for k, j in expected.items():
        assert math.isclose(got[k], j, rel_tol=1e-12)


def test_similarity_join_with_a_hub_supplier(spark):
    # Every company buys from the hub; pairs must still be found exactly.
    sets = {"c1": {"hub", "x", "y"}, "c2": {"hub", "x", "y"}, "c3": {"hub", "x", "z"},
            "c4": {"hub", "p", "q", "r"}, "c5": {"hub", "p", "q", "s"}, "c6": {"hub", "m", "n"},
            "c7": {"hub", "x"}}
    edge_rows = [(s, c) for c, ss in sets.items() for s in ss]
    edges = spark.createDataFrame(edge_rows, "startnode string, endnode string")
    got = {(r[0], r[1]): r[2] for r in rows(similar_supply_bases(edges))}
    expected = _all_pairs({c: s for c, s in sets.items() if len(s) >= 3}, 0.5)
    assert got == pytest.approx(expected)
    assert ("c1", "c2") in got and ("c4", "c5") in got


def test_shared_holders_with_a_custodian_in_every_company(spark):
    from filingweave.plans.statistics import shared_holder_pairs
    # Invented holders: a custodian in every company, plus a few shared others.
    holdings = {"c1": {"cust", "x", "y"}, "c2": {"cust", "x", "y"}, "c3": {"cust", "x"},
                "c4": {"cust", "z"}, "c5": {"cust"}, "c6": {"x", "y", "z"}}
    data = [(h, c, 10.0) for c, hs in holdings.items() for h in hs] + [("y", "c3", 1.0)]
    edges = spark.createDataFrame(data, "startnode string, endnode string, ratio double")
    got = {(r[0], r[1]): r[2] for r in rows(shared_holder_pairs(edges))}
    expected = {}
    for a, b in combinations(sorted(holdings), 2):
        shared = len(holdings[a] & holdings[b])
        if shared >= 2:
            expected[(a, b)] = shared
    assert got == expected


def test_two_custodians_make_a_result_of_every_pair_they_share(spark):
    from filingweave.plans.statistics import shared_holder_pairs
    # Invented holders: two custodians share every third company, a third one is in all of them.
    holdings = {f"c{i:02}": {"all"} | ({"one", "two"} if i % 3 == 0 else {f"own{i}"}) for i in range(30)}
    edges = spark.createDataFrame([(h, c, 5.0) for c, hs in holdings.items() for h in hs] * 2,
                                  "startnode string, endnode string, ratio double")
    every = {(a, b): len(holdings[a] & holdings[b]) for a, b in combinations(sorted(holdings), 2)}
    for least in (2, 3, 4):
        got = {(r[0], r[1]): r[2] for r in rows(shared_holder_pairs(edges, min_shared=least))}
        assert got == {pair: n for pair, n in every.items() if n >= least}
